"""Per-run ordered logic on a very long run that crosses many turn blocks.

The run is made up for the test: 3,000 turns with gaps in turn numbers,
stretches of invalid decisions longer than a block boundary's reach, and
gold pickups, next to a short run.
"""

import pytest

from gridtrace.functions.ordered import long_key_blocks, with_bucket
from gridtrace.operators import gold, local_models, rollup, silver
from gridtrace.sources.schemas import RUN_SCHEMA, TURN_SCHEMA

DIRS = ["HAUT", "BAS", "GAUCHE", "DROITE"]


def make_turns():
    rows = []
    tours = [t for t in range(1, 3200) if t % 97 != 0][:3000]
    for i, t in enumerate(tours):
        invalid = (1010 <= t <= 1040) or (2040 <= t <= 2060) or t % 11 == 0
        direction = None if invalid else DIRS[(t * 7) % 4]
        distance = None if t % 13 == 0 else (t * 3) % 9
        rows.append((4, "long", t, direction, None, t % 50, direction is not None, t % 37 == 0,
                     0, 0, 1, 1, distance, 3))
    for t in range(1, 6):
        rows.append((4, "short", t, DIRS[t % 4], None, 1, True, t == 3, 0, 0, 0, 1, t, 1))
    return rows


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(make_turns(), TURN_SCHEMA)


@pytest.fixture(scope="module")
def expected():
    by_run = {}
    for row in make_turns():
        by_run.setdefault(row[1], []).append(row)
    out = {}
    for run_id, rows in by_run.items():
        rows.sort(key=lambda r: r[2])
        valid, gold_count, kept = [], 0, []
        for step, r in enumerate(rows, start=1):
            gold_count += 1 if r[7] else 0
            if r[12] is not None:
                kept.append(r[12])
            out[(run_id, r[2])] = {"history": valid[-8:], "gold": gold_count, "step": step,
                                   "rolling": sum(kept[-3:]) / len(kept[-3:]) if r[12] is not None else None}
            if r[3] is not None:
                valid.append(r[3])
    return out


def test_move_history(spark, turns, expected):
    got = {(r["run_id"], r["tour"]): list(r["historique"])
           for r in rollup.move_history(silver.silver_turns_bucketed(turns)).collect()}
    assert got == {k: v["history"] for k, v in expected.items()}


@pytest.fixture(params=["by run", "by block"])
def blocks(request, turns):
    """How turns meet their run row: on the run alone, or on the run and its turn block."""
    return long_key_blocks(turns, "run_id", "tour") if request.param == "by block" else None


def test_running_gold_count(spark, turns, expected, blocks):
    runs = spark.createDataFrame([(4, rid, None, "greedy", None, None, "degage", None, 7, 3, 0, 5000, "tout",
                                   None, None, None, None, True, 1, 1, 0, 1, 1)
                                  for rid in ("long", "short")], RUN_SCHEMA)
    got = {(r["run_id"], r["tour"]): r["ors_cumules"]
           for r in rollup.turn_status_label(silver.silver_runs(runs),
                                             silver.silver_turns_bucketed(turns), blocks).collect()}
    assert got == {k: v["gold"] for k, v in expected.items()}


def test_steps_and_rolling_mean(spark, turns, expected, blocks):
    steps = {(r["run_id"], r["step"]): r["tour"]
             for r in local_models.run_trajectories(silver.silver_turns_bucketed(turns)).collect()
             if r["step"] > 0}
    assert {(k[0], v["step"]): k[1] for k, v in expected.items()} == steps
    runs = spark.createDataFrame([(4, rid, None, "greedy", None, None, "degage", None, 7, 3, 0, 5000, "tout",
                                   None, None, None, None, True, 1, 1, 0, 1, 1)
                                  for rid in ("long", "short")], RUN_SCHEMA)
    rolling = {(r["run_id"], r["tour"]): r["distance_glissante_3"]
               for r in gold.rolling_gold_distance(silver.silver_runs(runs),
                                                   silver.silver_turns_bucketed(turns), blocks).collect()}
    assert rolling == {k: pytest.approx(v["rolling"]) for k, v in expected.items() if v["rolling"] is not None}


def test_blocks_are_bounded(spark, turns):
    blocks = with_bucket(turns, "tour").groupBy("run_id", "_bucket").count().collect()
    assert max(r["count"] for r in blocks) <= 1024
    assert len([r for r in blocks if r["run_id"] == "long"]) >= 3
