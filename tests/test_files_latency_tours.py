"""Outside files with broken parts, mergeable latency summaries and tours; all rows are made up for the tests."""

import datetime as dt
import itertools
import time
from collections import defaultdict

import numpy as np
import pytest

from gridtrace.operators import latency, paths
from gridtrace.plans import queries
from gridtrace.sources import bronze, files

CSV = '''editeur,modele,commentaire,n_parametres_mds,classe_taille,parametres_publies
Éditeur A," a, ""b""\nc ","",0.5,petit,true
,m2,  espaces ,,grand,false
B,m3,x,1.5,petit
B,m4,x,beaucoup,petit,true
B,m5,x,2,petit,peut-être
B,m6,x,3,petit,true,trop
B,m7,"é",7,,true
'''


def test_registry_csv_keeps_broken_records_apart(spark, tmp_path):
    (tmp_path / "registry.csv").write_text(CSV, encoding="utf-8")
    found = files.read_registry_csv(spark, str(tmp_path / "registry.csv"), str(tmp_path / "quarantine"))
    assert [tuple(r) for r in found.orderBy("modele").collect()] == [
        (' a, "b"\nc ', "Éditeur A", 0.5, "petit", True, None), ("m2", None, None, "grand", False, "  espaces "),
        ("m7", "B", 7.0, None, True, "é")]
    broken = {r["record"].strip(): r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert broken == {"B,m3,x,1.5,petit": "wrong number of fields", "B,m6,x,3,petit,true,trop": "wrong number of fields",
                      "B,m4,x,beaucoup,petit,true": "a value does not fit its type",
                      "B,m5,x,2,petit,peut-être": "a value does not fit its type"}
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="expected the columns"):
        files.read_registry_csv(spark, str(tmp_path / "other.csv"), str(tmp_path / "quarantine"))


def test_layouts_that_are_not_sound_give_no_cells(spark, tmp_path):
    grids = [(1, [[1, 0], [3, 2]]), (2, []), (3, None), (4, [[1, 0], [3]]), (5, [[1, None], [0, 0]]), (6, [[7]]), (7, [[3]]), (8, [None])]
    found = files.load_layouts(spark.createDataFrame(grids, "map_id long, grille array<array<int>>"), str(tmp_path / "quarantine"))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 0, 0, 1), (1, 2, 0, 1, 0), (1, 2, 1, 0, 3), (1, 2, 1, 1, 2), (7, 1, 0, 0, 3)}
    reasons = {r["map_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert reasons == {2: "no rows", 3: "no rows", 4: "not square", 5: "missing or unknown code", 6: "missing or unknown code", 8: "not square"}


def test_files_of_old_versions_read_with_null_columns(spark, tmp_path, sf0001):
    runs = bronze.Bronze(spark, sf0001).runs
    late = {"n_or_accessible": 2, "iteration": 3, "memoire": 3}
    for version in (1, 2, 3, 4):
        rows = runs.where(runs["schema_version"] == version).drop(*[c for c, since in late.items() if version < since])
        rows.select(*sorted(rows.columns)).write.parquet(str(tmp_path / f"v{version}"))
    whole = bronze.read_bronze_folder(spark, str(tmp_path / "v*"), "game_runs")
    assert whole.schema == runs.schema and sorted(map(str, whole.collect())) == sorted(map(str, runs.collect()))
    old = bronze.read_bronze_folder(spark, str(tmp_path / "v1"), "game_runs")
    assert old.schema == runs.schema and old.where("memoire is not null or iteration is not null").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latency_trend_ranks(spark, folder, request):
    data = request.getfixturevalue(folder)
    runs = {r["run_id"]: r for r in queries.silver_runs(spark, data).collect()}
    by_day = defaultdict(list)
    for t in queries.silver_turns(spark, data).select("run_id", "latence_ms").collect():
        if t["run_id"] in runs:
            run = runs[t["run_id"]]
            by_day[run["variante"], run["horodatage"].date()].append(t["latence_ms"])
    rows = queries.latency_trend(spark, data).collect()
    assert {(r["variante"], r["jour"]) for r in rows} == set(by_day)
    for r in rows:
        days = [by_day.get((r["variante"], r["jour"] - dt.timedelta(days=d)), []) for d in range(30)]
        values = np.sort(np.concatenate(days))
        assert r["n_tours"] == len(values)
        for q, value in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            slack = 1 + 0.01 * len(values)
            assert low <= high and low - slack <= q * len(values) <= high + slack


def test_summaries_merge_within_their_rank_error(spark):
    draw = np.random.default_rng(1)
    rows = [("v", dt.date(2024, 1, 1 + i % 25), int(x)) for i, x in enumerate(draw.lognormal(6, 1, 100_000))]
    daily = (spark.createDataFrame(rows, "variante string, jour date, latence_ms long").groupBy("variante", "jour")
             .agg(*[c.alias(n) for c, n in zip(latency.summary("latence_ms"), ("n", "sketch"))]))
    last = latency.latency_trend(daily).orderBy("jour").collect()[-1]
    values = np.sort([r[2] for r in rows])
    assert last["n_tours"] == 100_000
    for q, value in ((0.5, last["p50_ms"]), (0.95, last["p95_ms"])):
        assert abs(np.searchsorted(values, value) / len(values) - q) < 0.005


def test_tours_match_all_orders_and_twenty_gold_cells_end():
    draw = np.random.default_rng(2)
    lengths = lambda n, side: (lambda p: np.abs(p[:, None] - p[None, :n]).sum(2).astype(float))(draw.integers(0, side, (n + 1, 2)))
    for n in (1, 2, 5, 7):
        legs = lengths(n, 9)
        best = min(legs[n, o[0]] + sum(legs[a, b] for a, b in zip(o, o[1:])) for o in itertools.permutations(range(n)))
        assert paths.shortest_tour(legs) == best
        assert paths._tour(legs, np.inf, None)[0] == best
    start = time.monotonic()
    assert 0 < paths.shortest_tour(lengths(20, 9)) < 80 and time.monotonic() - start < 120
