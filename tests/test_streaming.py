"""Streaming jobs: files landing in several batches, late, with a stop and restart,
must end equal to the batch computation over the whole tables."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace.functions.columns import utc_date, variant_key
from gridtrace.operators import gold, responses, silver
from gridtrace.sources.bronze import read_table
from gridtrace.sources.schemas import RUN_SCHEMA, TURN_SCHEMA
from gridtrace.streaming import ingest, refresh

from conftest_library import _normalise, data_dir


def land_in_parts(table: str, folder: str, parts: int, start: int, stop: int) -> None:
    """Write parts [start, stop) of a table as separate files, newest rows first (late files)."""
    rows = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet")
    n = rows.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, stop):
        chunk = rows.slice(bounds[parts - 1 - i], bounds[parts - i] - bounds[parts - 1 - i])
        pq.write_table(chunk, f"{folder}/part-{i:03d}.parquet")


def rows(df):
    return sorted((tuple(_normalise(v) for v in r) for r in df.collect()), key=lambda t: tuple(map(str, t)))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridtrace-stream-")


def test_runs_ingest_restart_equals_distinct_rows(spark, scratch):
    landing = f"{scratch}/landing"
    paths = ingest.StreamPaths.under(f"{scratch}/job")
    land_in_parts("game_runs", landing, 5, 0, 3)
    ingest.runs_stream_ingest(spark, landing, paths, max_files_per_trigger=1)
    land_in_parts("game_runs", landing, 5, 3, 5)
    ingest.runs_stream_ingest(spark, landing, paths, max_files_per_trigger=1)
    ingest.runs_stream_ingest(spark, landing, paths)
    got = spark.read.schema(ingest.RUN_SCHEMA).parquet(paths.output)
    expected = read_table(spark, f"{data_dir('sf0.01')}/game_runs.parquet", "game_runs").distinct()
    assert rows(got) == rows(expected)


def test_rows_a_microsecond_apart_have_different_keys(spark):
    times = spark.sql("""SELECT timestamp'2024-01-01 10:00:00.000001' AS at UNION ALL
                         SELECT timestamp'2024-01-01 10:00:00.000002' UNION ALL
                         SELECT timestamp'2024-01-01 10:00:00.000002'""")
    assert times.select(ingest.full_row_key(["at"])).distinct().count() == 2


def test_turns_ingest_one_row_per_key(spark, scratch):
    landing = f"{scratch}/landing"
    paths = ingest.StreamPaths.under(f"{scratch}/job")
    land_in_parts("game_turns", landing, 4, 0, 2)
    ingest.turns_stream_ingest(spark, landing, paths, max_files_per_trigger=1)
    land_in_parts("game_turns", landing, 4, 2, 4)
    ingest.turns_stream_ingest(spark, landing, paths, max_files_per_trigger=1)
    got = spark.read.schema(ingest.TURN_SCHEMA).parquet(paths.output)
    source = read_table(spark, f"{data_dir('sf0.01')}/game_turns.parquet", "game_turns")
    assert got.count() == got.select("run_id", "tour").distinct().count()
    assert got.count() == source.select("run_id", "tour").distinct().count()
    # Kept rows are rows of the source.
    assert got.exceptAll(source).count() == 0


def test_responses_stream_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    paths = ingest.StreamPaths.under(f"{scratch}/job")
    land_in_parts("llm_responses", landing, 3, 0, 1)
    ingest.responses_stream_parse(spark, landing, paths, max_files_per_trigger=1)
    land_in_parts("llm_responses", landing, 3, 1, 3)
    ingest.responses_stream_parse(spark, landing, paths, max_files_per_trigger=1)
    got = spark.read.parquet(paths.output).select(*responses.DECISION_COLUMNS)
    batch = responses.decision_parse_batch(
        read_table(spark, f"{data_dir('sf0.01')}/llm_responses.parquet", "llm_responses"))
    assert rows(got) == rows(batch)


def test_daily_activity_counts_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    root = f"{scratch}/job"
    land_in_parts("game_runs", landing, 4, 0, 2)
    ingest.daily_activity_stream(spark, landing, root, max_files_per_trigger=1)
    land_in_parts("game_runs", landing, 4, 2, 4)
    ingest.daily_activity_stream(spark, landing, root, max_files_per_trigger=1)
    got = ingest.daily_activity_result(spark, root)
    runs = read_table(spark, f"{data_dir('sf0.01')}/game_runs.parquet", "game_runs")
    expected = runs.groupBy(utc_date(F.col("horodatage")).alias("jour"), variant_key().alias("variante")).agg(
        F.count(F.lit(1)).alias("n_lignes"), F.count_distinct("run_id").alias("n_runs"),
        F.count_if(F.col("success")).alias("n_succes"))
    assert rows(got) == rows(expected)


def test_incremental_refresh_equals_batch_kpis(spark, scratch):
    runs_landing, turns_landing = f"{scratch}/runs", f"{scratch}/turns"
    root = f"{scratch}/job"
    land_in_parts("game_turns", turns_landing, 3, 0, 2)
    land_in_parts("game_runs", runs_landing, 3, 0, 1)
    refresh.gold_incremental_refresh(spark, runs_landing, turns_landing, root, n_buckets=8,
                                     max_files_per_trigger=1)
    land_in_parts("game_turns", turns_landing, 3, 2, 3)
    land_in_parts("game_runs", runs_landing, 3, 1, 3)
    refresh.gold_incremental_refresh(spark, runs_landing, turns_landing, root, n_buckets=8,
                                     max_files_per_trigger=1)
    got = refresh.refreshed_run_kpis(spark, root)
    folder = data_dir("sf0.01")
    batch = gold.run_kpis(silver.silver_runs(read_table(spark, f"{folder}/game_runs.parquet", "game_runs")),
                          silver.silver_turns_bucketed(read_table(spark, f"{folder}/game_turns.parquet",
                                                                  "game_turns")))
    assert rows(got) == rows(batch.select(*refresh.REFRESH_COLUMNS))


def test_refresh_reads_a_batch_once_per_table(spark, scratch):
    """Made-up rows: turns before their run, rows without a run, a replayed batch, an empty batch."""
    schema = T.StructType([T.StructField("_kind", T.StringType()), T.StructField("_run", RUN_SCHEMA), T.StructField("_turn", TURN_SCHEMA)])
    run = lambda key, turns: ("run", key, turns)
    turn = lambda key, tour: ("turn", key, tour)
    read = spark.sparkContext.accumulator(0)

    def batch(*landed):
        rows = [(kind,
                 (4, key, None, "greedy", None, None, "degage", None, 3, 1, 0, 9, "tout", *[None] * 4, True, n, 1, 0, 1, 1) if kind == "run" else None,
                 (4, key, n, "HAUT", None, n, False, False, *[0] * 4, n, 1) if kind == "turn" else None) for kind, key, n in landed]

        def counted(row):
            read.add(1)
            return row

        made = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)
        bucket = F.pmod(F.xxhash64(F.coalesce("_run.run_id", "_turn.run_id")), F.lit(4)).cast("int")
        return made.withColumn("bucket", bucket)

    handle = refresh._refresh_batch(spark, scratch, 4)
    first = [turn("a", 1), turn("a", 2), turn("a", 2), turn(None, 1), run("b", 7), run(None, 1)]
    handle(batch(*first), 0)
    assert read.value == 2 * len(first)
    for _ in range(2):
        handle(batch(run("a", 2), turn("c", 1)), 1)
    handle(batch(), 2)
    found = {r["run_id"]: (r["turns"], r["coups_bloques"], r["distance_or_moyenne"]) for r in refresh.refreshed_run_kpis(spark, scratch).collect()}
    assert found == {"a": (2, 2, 1.5), "b": (7, None, None)}
