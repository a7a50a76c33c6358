"""Greedy games, lost steps, variant strengths, answer stability, forecasts and publishing against plain readings."""

import datetime as dt
from collections import defaultdict, deque

import numpy as np
import pytest

from gridtrace.functions.ordered import long_key_blocks
from gridtrace.operators import contests, forecast, greedy_games, lost_steps, silver
from gridtrace.plans import publish, queries
from gridtrace.sources.bronze import Bronze, read_bronze_folder, table_path
from gridtrace.sources.schemas import CELL_SCHEMA, RUN_SCHEMA, TURN_SCHEMA

FREE = {(r, c) for r in range(5) for c in range(5)}


def test_greedy_player_wins_gets_stuck_and_finds_nothing():
    won = greedy_games.play((0, 0), FREE, [(0, 2), (4, 2)], "tout")
    assert won["success"] and won["moves"] == ["DROITE"] * 2 + ["BAS"] * 4 and won["ors_ramasses"] == 2
    assert [t["distance_or"] for t in won["historique"]] == [1, 4, 3, 2, 1, None]
    first = greedy_games.play((0, 0), FREE, [(0, 2), (4, 2)], "premier")
    assert first["success"] and first["turns"] == 2 and first["historique"][-1]["ors_restants"] == 1
    stuck = greedy_games.play((0, 0), FREE - {(0, 1)}, [(0, 2)], "premier")
    assert not stuck["success"] and stuck["moves"] == ["DROITE"] * 40 and stuck["invalides"] == 0
    empty = greedy_games.play((0, 0), FREE, [], "tout")
    assert (empty["success"], empty["turns"], empty["invalides"], empty["moves"]) == (False, 40, 40, [])
    # Equally far: the first gold in row-major order; equally far down and right: down.
    assert greedy_games.play((2, 2), FREE, [(3, 3), (1, 1)], "premier")["moves"] == ["HAUT", "GAUCHE"]


def test_greedy_games_land_in_bronze_and_never_beat_the_optimum(spark, sf0001):
    games = queries.greedy_benchmark(spark, sf0001).collect()
    optimum = {r["map_id"]: r for r in queries.optimal_steps(spark, sf0001).collect()}
    assert games and all(g["turns"] >= optimum[g["map_id"]][g["objectif"]] for g in games if g["success"])
    root = queries._stream_root(spark, "greedy_benchmark", table_path(sf0001, "map_cells"))
    before = read_bronze_folder(spark, f"{root}/game_runs", "game_runs").select("run_id").collect()
    assert {g["run_id"] for g in games} <= {r[0] for r in before}
    again = queries.greedy_benchmark(spark, sf0001).collect()
    assert not {g["run_id"] for g in again} & {g["run_id"] for g in games}
    runs, turns = (read_bronze_folder(spark, f"{root}/{name}", name) for name in ("game_runs", "game_turns"))
    assert runs.count() == len(before) + len(games)
    assert turns.join(runs, "run_id", "left_semi").count() == runs.agg({"turns": "sum"}).first()[0]


def steps_to_gold(cells):
    """Plain breadth-first search from all gold of one map."""
    size = next(iter(cells.values()))["taille"]
    open_cells = {p for p, cell in cells.items() if cell["entity"] != 2 and 0 <= p[0] < size and 0 <= p[1] < size}
    found = {p: 0 for p in open_cells if cells[p]["entity"] == 3}
    queue = deque(found)
    while queue:
        r, c = queue.popleft()
        for step in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
            if step in open_cells and step not in found:
                found[step] = found[r, c] + 1
                queue.append(step)
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_lost_steps_match_a_walk_through_the_log(spark, folder, request):
    data = request.getfixturevalue(folder)
    maps, turns = defaultdict(dict), defaultdict(list)
    for cell in Bronze(spark, data).cells.collect():
        maps[cell["map_id"]][cell["r"], cell["c"]] = cell
    map_of = {("seed", cell["seed"]) if cell["seed"] is not None else cell["typologie"]: m for m, own in maps.items() for cell in own.values()}
    distance = {m: steps_to_gold(own) for m, own in maps.items()}
    for turn in queries.silver_turns(spark, data).collect():
        turns[turn["run_id"]].append(turn)
    expected = set()
    for run in queries.silver_runs(spark, data).collect():
        key = ("seed", run["seed"]) if run["typologie"] == "aleatoire" else run["typologie"]
        own = sorted(turns[run["run_id"]], key=lambda t: t["tour"])
        if key not in map_of or not own:
            continue
        end = next((i for i, t in enumerate(own) if t["or_ramasse"]), len(own)) + 1
        own, d = own[:end], distance[map_of[key]]
        before = [d.get((t["pos_avant_row"], t["pos_avant_col"])) for t in own]
        after = [d.get((t["pos_apres_row"], t["pos_apres_col"])) for t in own]
        walked = [(b, a) for t, b, a in zip(own, before, after) if t["direction"] and not t["bloque"]]
        detours = None if any(None in pair for pair in walked) else sum(1 + a - b for b, a in walked)
        expected.add((run["run_id"], len(own), before[0], after[-1], sum(t["direction"] is None for t in own),
                      sum(t["bloque"] for t in own), detours))
    assert {tuple(r) for r in queries.lost_steps(spark, data).collect()} == expected and expected


@pytest.mark.parametrize("by_block", [False, True])
def test_lost_steps_of_a_run_longer_than_a_turn_block(spark, by_block):
    """Made-up games on a 3 x 3 map with gold at (0, 2); every turn was logged twice."""
    def turn(run, tour, direction, before, after, gold=False):
        return 4, run, tour, direction, None, 1, before != after, gold, *before, *after, None, 1

    start, middle, gold, nowhere = (0, 0), (0, 1), (0, 2), (None, None)
    rows = [turn("long", t, "HAUT", start, start) for t in range(1, 1501)]
    rows += [turn("long", 1501, "DROITE", start, middle), turn("long", 1502, None, middle, middle), turn("long", 1503, "DROITE", middle, gold, True)]
    rows += [turn("long", t, "HAUT", gold, gold, t == 2900) for t in range(1504, 3001)]
    rows += [turn("unplaced", 1, "DROITE", start, nowhere), turn("unlogged", 1, "DROITE", start, middle)]
    rows += [turn(None, 1, "DROITE", start, middle), turn("long", None, "DROITE", start, middle)]
    turns = spark.createDataFrame(rows * 2, TURN_SCHEMA)
    runs = spark.createDataFrame([(4, run, None, "greedy", None, None, "degage", None, 3, 1, 0, 5000, "tout", *[None] * 4, True, 1, 1, 0, 1, 1)
                                  for run in ("long", "unplaced", "turnless")], RUN_SCHEMA)
    cells = spark.createDataFrame([(1, "degage", None, 3, r, c, 3 if (r, c) == gold else 0) for r in range(3) for c in range(3)], CELL_SCHEMA)
    blocks = long_key_blocks(turns, "run_id", "tour") if by_block else None
    found = lost_steps.lost_steps(silver.silver_runs(runs), silver.silver_turns_bucketed(turns), cells, blocks)
    assert {tuple(r) for r in found.collect()} == {("long", 1503, 2, 0, 1, 1500, 0), ("unplaced", 1, 2, None, 0, 0, None)}


def test_lost_steps_read_whole_turns_once(spark, sf0001):
    plan = queries.lost_steps(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "raison" in line for line in plan.splitlines()) == 1, plan


def test_strengths_are_the_most_likely_ones_in_each_group(spark):
    schema = "variante_a string, variante_b string, victoires_a long, victoires_b long, egalites long"
    rows = [("a", "b", 3, 1, 0), ("b", "c", 0, 40, 3), ("a", "c", 2, 2, 1), ("x", "y", 0, 0, 0), ("y", "z", 900_000, 0, 0)]
    found = {r["variante"]: r for r in contests.variant_strength(spark.createDataFrame(rows, schema)).collect()}
    swapped = [(b, a, lost, won, ties) for a, b, won, lost, ties in rows]
    mirrored = {r["variante"]: r for r in contests.variant_strength(spark.createDataFrame(swapped, schema)).collect()}
    assert {v: r["groupe"] for v, r in found.items()} == dict(a="a", b="a", c="a", x="x", y="x", z="x")
    assert found["a"]["n_adversaires"] == 2 and found["x"]["n_adversaires"] == 1
    for name, row in found.items():
        assert mirrored[name]["force"] == pytest.approx(row["force"], rel=1e-6)
        # At the maximum, every variant has as many points as its strength predicts.
        surplus = 0
        for a, b, won, lost, ties in rows:
            if name in (a, b):
                other, own = (b, won) if name == a else (a, lost)
                chance = row["force"] / (row["force"] + found[other]["force"])
                surplus += own + ties / 2 + 0.5 - (won + lost + ties + 1) * chance
        assert abs(surplus) < 1e-4
    for group in ("abc", "xyz"):
        assert np.prod([found[v]["force"] for v in group]) == pytest.approx(1)
    assert contests.variant_strength(spark.createDataFrame([], schema)).count() == 0


def test_forecast_beats_the_share_and_ignores_what_comes_later(spark, sf001, tmp_path):
    runs, turns = queries.silver_runs(spark, sf001), queries.silver_turns(spark, sf001)
    games = forecast.early_games(runs, turns).checkpoint()
    told = forecast.early_stop_forecast(games, str(tmp_path / "model")).collect()
    ordered = sorted(games.select("horodatage", "run_id", "success").collect())
    judged = ordered[len(ordered) - len(ordered) // 5:]
    assert {r["run_id"] for r in told} == {r["run_id"] for r in judged} and len(told) == len(judged)
    share = np.mean([r["success"] for r in ordered[:len(ordered) - len(judged)]])
    error = np.mean([(r["probabilite"] - r["success"]) ** 2 for r in told])
    assert error <= 0.75 * np.mean([(share - r["success"]) ** 2 for r in told])
    later = "CASE WHEN tour > 10 THEN NOT {0} ELSE {0} END"
    changed = turns.selectExpr("*", f"{later.format('or_ramasse')} AS _gold").drop("or_ramasse").withColumnRenamed("_gold", "or_ramasse")
    results_gone = runs.selectExpr("* EXCEPT (turns, ors_ramasses, invalides)")
    assert forecast.early_games(results_gone, changed).exceptAll(games).count() == 0


def test_forecast_without_anything_to_learn(spark, tmp_path):
    schema = "run_id string, horodatage timestamp, success boolean"
    rows = [(str(i), dt.datetime(2024, 1, 1), True) for i in range(6)]
    assert forecast.early_stop_forecast(spark.createDataFrame(rows, schema), str(tmp_path)).collect() == [("5", True, 1.0)]
    assert forecast.early_stop_forecast(spark.createDataFrame([], schema), str(tmp_path)).count() == 0


def test_publishing_switches_all_names_at_once(spark, sf0001, odd, tmp_path, monkeypatch):
    root = str(tmp_path)
    with pytest.raises(LookupError):
        publish.open_published(spark, root)
    listed = lambda schema: {r["nom"]: (r["genre"], r["n_lignes"]) for r in publish.published_names(spark, schema).collect()}
    first = publish.publish(spark, Bronze(spark, sf0001), root)
    old = publish.open_published(spark, root)
    before = listed(old)
    assert before["stg_runs"] == ("view", queries.silver_runs(spark, sf0001).count()) and before["modeles_llm"][0] == "table"

    def stopped(bronze, wh):
        wh.write(bronze.runs, "silver_runs")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(publish, "build_tables", stopped)
        with pytest.raises(RuntimeError):
            publish.publish(spark, Bronze(spark, odd), root)
    assert publish.current_build(spark, root) == first
    second = publish.publish(spark, Bronze(spark, odd), root)
    assert publish.current_build(spark, root) == second
    # A reader of the old build goes on with it; a new one sees the new build.
    assert listed(old) == before != listed(publish.open_published(spark, root))
