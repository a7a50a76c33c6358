"""Whole builds, landing, gates and the remaining jobs against hand-checked expectations."""

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtrace.operators import responses, rollup
from gridtrace.plans import queries, warehouse
from gridtrace.sources import census, landing
from gridtrace.sources.bronze import Bronze, read_bronze_folder, read_table

from conftest_library import data_dir


def test_landing_flattens_quarantines_and_appends(spark, sf001):
    root = tempfile.mkdtemp(prefix="gridtrace-landing-")
    results = read_table(spark, f"{sf001}/run_results.parquet", "run_results")
    landed = landing.land_run_results(results, f"{root}/runs", f"{root}/turns", f"{root}/quarantine")
    landing.land_run_results(results, f"{root}/runs", f"{root}/turns", f"{root}/quarantine")
    raw = pq.read_table(f"{sf001}/run_results.parquet").to_pylist()

    def valid(g):
        needed = ["run_id", "horodatage", "cerveau", "typologie", "taille_carte", "n_or_initial",
                  "n_ennemis", "max_turns", "objectif", "resultat"]
        if any(g[k] is None for k in needed) or g["resultat"]["historique"] is None:
            return False
        return all(e["tour"] is not None and e["latence_ms"] is not None and e["bouge"] is not None
                   and e["or_ramasse"] is not None and e["ors_restants"] is not None
                   and e["pos_avant"] is not None and len(e["pos_avant"]) == 2
                   and e["pos_apres"] is not None and len(e["pos_apres"]) == 2
                   for e in g["resultat"]["historique"])

    good = [g for g in raw if valid(g)]
    expected_turns = sorted((g["run_id"], e["tour"], e["direction"], e["raison"], e["pos_apres"][0])
                            for g in good for e in g["resultat"]["historique"])
    got = sorted((r["run_id"], r["tour"], r["direction"], r["raison"], r["pos_apres_row"])
                 for r in landed.collect())
    assert got == expected_turns
    assert {r["schema_version"] for r in landed.collect()} <= {4}
    # Append-only: the second landing adds the same rows again, nothing is rewritten.
    assert read_bronze_folder(spark, f"{root}/turns", "game_turns").count() == 2 * len(expected_turns)
    assert read_bronze_folder(spark, f"{root}/runs", "game_runs").count() == 2 * len(good)
    bad = spark.read.parquet(f"{root}/quarantine")
    assert bad.count() == 2 * (len(raw) - len(good))
    assert bad.where(F.col("regles").isNull() | (F.col("regles") == "")).count() == 0


def test_warehouse_rerun_overwrites(spark, sf0001):
    root = tempfile.mkdtemp(prefix="gridtrace-wh-")
    first = warehouse.warehouse_build(spark, Bronze(spark, sf0001), root).count()
    second = warehouse.warehouse_build(spark, Bronze(spark, sf0001), root).count()
    assert first == second
    wh = warehouse.Warehouse(spark, root)
    assert wh.read("silver_runs").count() == wh.read("silver_runs").select("run_id").distinct().count()
    assert wh.read("checks").count() == 26


def test_quarantine_holds_rows_with_null_required_columns(spark, odd):
    root = tempfile.mkdtemp(prefix="gridtrace-quarantine-")
    b = Bronze(spark, odd)
    census.write_quarantine(b.runs, b.turns, root)
    counts = {(r["table_name"], r["column_name"]): r["n_null"]
              for r in census.conformance_counts(b.runs, b.turns).collect()}
    bad_runs = spark.read.parquet(f"{root}/game_runs").count()
    assert bad_runs >= max(v for (t, _), v in counts.items() if t == "game_runs")


def test_latency_quantiles_within_rank_error(spark, sf001):
    got = {r["variante"]: r for r in queries.latency_quantiles_approx(spark, sf001).collect()}
    turns = queries.silver_turns(spark, sf001)
    runs = queries.silver_runs(spark, sf001).select("run_id", "variante")
    values = {}
    for r in turns.join(runs, "run_id").select("variante", "latence_ms").collect():
        values.setdefault(r["variante"], []).append(r["latence_ms"])
    for variante, lat in values.items():
        lat.sort()
        n = len(lat)
        assert got[variante]["n_tours"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = got[variante][col]
            ranks = [i + 1 for i, x in enumerate(lat) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1, (variante, q)


def test_run_matrix_labels_and_rejects_unknown_typologies(spark, sf001):
    matrix = queries.run_matrix(spark, sf001).collect()
    for r in matrix:
        assert (r["seed"] is None) == (r["typologie"] != "aleatoire")
        assert (r["modele"] == "vela-pro") == (r["cerveau"] == "llm_local")
        label = r["cerveau"] + (f"/r{r['rayon_vision']}" if r["rayon_vision"] else "") + " · " + r["typologie"]
        label += f" · seed={r['seed']}" if r["seed"] is not None else ""
        assert r["etiquette"] == label
    bogus = spark.createDataFrame([("nowhere", "greedy", None)], "typologie string, cerveau string, rayon_vision int")
    with pytest.raises(rollup.UnknownTypologyError, match="nowhere"):
        rollup.run_matrix(spark, bogus)


def test_latest_response_per_turn_brute_force(spark, sf001):
    table = pq.read_table(f"{sf001}/llm_responses.parquet").to_pylist()
    latest = {}
    counts = {}
    for r in table:
        if r["run_id"] is None or r["tour"] is None:
            continue
        key = (r["run_id"], r["tour"])
        counts[key] = counts.get(key, 0) + 1
        if key not in latest or (r["received_at"], r["response_id"]) > (latest[key]["received_at"],
                                                                          latest[key]["response_id"]):
            latest[key] = r
    got = {(r["run_id"], r["tour"]): (r["response_id"], r["n_essais"])
           for r in queries.latest_response_per_turn(spark, sf001).collect()}
    assert got == {k: (v["response_id"], counts[k]) for k, v in latest.items()}
