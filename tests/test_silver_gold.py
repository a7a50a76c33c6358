"""Silver and gold tables against their reference SQL, on two data folders."""

import pytest

from gridtrace.operators import gold, silver
from gridtrace.plans import queries
from gridtrace.sources.schemas import TURN_SCHEMA

from conftest_library import assert_same_rows

CASES = [
    (queries.silver_runs, silver.SILVER_RUNS_SQL),
    (queries.silver_turns, silver.SILVER_TURNS_SQL),
    (queries.run_kpis, gold.RUN_KPIS_SQL),
    (queries.scenario_variant_kpis, gold.SCENARIO_VARIANT_KPIS_SQL),
    (queries.rolling_gold_distance, gold.ROLLING_GOLD_DISTANCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, query, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


def test_long_run_crosses_turn_blocks(spark):
    """Previous-row logic must join turn blocks of a long run seamlessly."""
    rows = [(4, "long", t, "BAS", None, 1, True, False, 0, 0, 1, 0,
             None if t % 7 == 0 else t % 5, 1) for t in range(1, 2600)]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    got = {r["tour"]: r["distance_or_prec"]
           for r in silver.silver_turns(turns).collect()}
    for t in range(2, 2600):
        prev = None if (t - 1) % 7 == 0 else (t - 1) % 5
        assert got[t] == prev, t
    assert got[1] is None
