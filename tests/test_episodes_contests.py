"""Stuck episodes, head-to-head results and the coach's effect against plain Python readings."""

from collections import defaultdict
from fractions import Fraction

import pytest

from gridtrace.operators import episodes
from gridtrace.operators.silver import silver_turns_bucketed
from gridtrace.plans import queries
from gridtrace.sources.schemas import TURN_SCHEMA


def plain_episodes(turns):
    by_run = defaultdict(dict)
    for t in turns:
        by_run[t["run_id"]][t["tour"]] = t
    move = lambda t: (t["direction"], t["pos_avant_row"], t["pos_avant_col"])
    found = set()
    for run_id, own in by_run.items():
        series = []
        for tour in [*sorted(own), None]:
            t = own.get(tour)
            if series and not (t and t["bloque"] and tour == series[-1]["tour"] + 1 and move(t) == move(series[-1])):
                if len(series) > 1:
                    reasons = {s["raison"] for s in series} - {None}
                    found.add((run_id, series[0]["tour"], series[-1]["tour"], len(series), *move(series[0]), len(reasons)))
                series = []
            if t and t["bloque"]:
                series.append(t)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stuck_episodes_match_a_scan(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = queries.stuck_episodes(spark, data).collect()
    runs = {r["run_id"]: (r["typologie"], r["variante"]) for r in queries.silver_runs(spark, data).collect()}
    assert {tuple(r)[:8] for r in rows} == plain_episodes(queries.silver_turns(spark, data).collect()) and rows
    assert all((r["typologie"], r["variante"]) == runs.get(r["run_id"], (None, None)) for r in rows)


def test_episode_across_block_borders_is_one_row(spark):
    """Invented turns: blocked from 1,000 to 3,100 with one changed direction and one gap."""
    names = [f.name for f in TURN_SCHEMA.fields]
    turn = lambda n, direction, reason: tuple({
        "schema_version": 4, "run_id": "r", "tour": n, "direction": direction, "raison": reason, "latence_ms": 1, "bouge": False,
        "or_ramasse": False, "pos_avant_row": 1, "pos_avant_col": 2, "pos_apres_row": 1, "pos_apres_col": 2, "distance_or": 3,
        "ors_restants": 1}[c] for c in names)
    turns = [turn(n, "BAS" if n == 2500 else "HAUT", f"raison {n % 7}" if n % 2 else None) for n in range(1000, 3101) if n != 3071]
    turns = spark.createDataFrame(turns + turns[:50], TURN_SCHEMA)
    none = spark.createDataFrame([], "run_id string, typologie string, variante string")
    found = {tuple(r)[1:4] + (r["n_raisons"],) for r in episodes.stuck_episodes(none, silver_turns_bucketed(turns)).collect()}
    assert found == {(1000, 2499, 1500, 7), (2501, 3070, 570, 7), (3072, 3100, 29, 7)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_head_to_head_matches_exact_fractions(spark, folder, request):
    data = request.getfixturevalue(folder)
    trials = defaultdict(lambda: defaultdict(list))
    for r in queries.silver_runs(spark, data).collect():
        if r["typologie"] != "aleatoire" or r["seed"] is not None:
            seed = r["seed"] if r["typologie"] == "aleatoire" else None
            trials[r["typologie"], seed, r["objectif"], r["max_turns"]][r["variante"]].append(r)
    results = defaultdict(list)
    for variants in trials.values():
        scores = {v: (Fraction(sum(r["ors_ramasses"] for r in rows), sum(r["n_or_initial"] for r in rows)),
                      -Fraction(sum(r["turns"] for r in rows), len(rows)))
                  for v, rows in variants.items() if sum(r["n_or_initial"] for r in rows)}
        for a in scores:
            for b in scores:
                if a < b:
                    results[a, b].append((scores[a], scores[b]))
    rows = queries.head_to_head(spark, data).collect()
    assert {(r["variante_a"], r["variante_b"]): tuple(r)[2:6] for r in rows} == {
        pair: (len(s), sum(a > b for a, b in s), sum(a < b for a, b in s), sum(a == b for a, b in s)) for pair, s in results.items()}
    assert sum(r["egalites"] for r in rows) > 0
    for r in rows:
        shared = results[r["variante_a"], r["variante_b"]]
        assert r["taux_or_a"] == pytest.approx(float(sum(a[0] for a, _ in shared) / len(shared)))
        assert r["taux_or_b"] == pytest.approx(float(sum(b[0] for _, b in shared) / len(shared)))
