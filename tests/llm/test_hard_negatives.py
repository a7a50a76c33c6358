"""Hard negatives against a search of all pairs, on vectors drawn for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtrace.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows):
    usable = {}
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v):
            row = (label, [int(np.floor(256 * x)) for x in v])
            usable[i] = min(usable.get(i, row), row)
    found = set()
    for a in (i for i in usable if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(usable[a][1], v)) for i, (_, v) in usable.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][0] == usable[a][0]][:5]:
            fits = [i for i in ranked if usable[i][0] != usable[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("shard_rows", [8192, 64])
def test_matches_all_pairs(spark, shard_rows):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(size=6) * 0.4).tolist(), int(draw.integers(3)), "clash") for i in range(400)]
    rows += [(1000 + i, rows[i][1], 1, "") for i in range(40)]  # ties
    rows += [(2000, None, 1, ""), (2010, [1.0, None], 1, ""), (2020, [float("nan")], 1, ""), (2030, [float("inf")], 1, ""),
             (2040, [1.0], None, ""), (2050, [0.0] * 6, 1, ""), (2060, [2.0], 2, ""), (None, [1.0], 1, ""), (2070, [], 0, ""),
             rows[10], (20, [9.0] * 6, 0, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, shard_rows=shard_rows)
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0 ** 20, 3.0], 1, ""), (1, [2.0 ** 25, 1.0], 1, ""), (2, [2.0 ** 25, 0.5], 2, ""), (3, [1.0, 1.0], 2, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == brute_force(rows) != set()
    with pytest.raises(Exception, match="64-bit"):
        huge = spark.createDataFrame([(0, [1e300], 1, ""), (1, [1e300], 1, "")], SCHEMA)
        hard_negatives.hard_negatives(huge, F.col("vec_id") % 10 == 0).collect()


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
