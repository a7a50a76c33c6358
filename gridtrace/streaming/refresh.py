"""Keep per-run KPIs current as bronze batches land (streaming upsert by run_id).

Both bronze streams are merged into one query, so one micro-batch at a time
touches the gold table.  Each micro-batch:

1. lands its raw run and turn rows in folders partitioned by
   ``(bucket, batch_id)`` where ``bucket = pmod(xxhash64(run_id), n)``; a
   replayed batch overwrites its own partitions, so nothing is counted twice;
2. recomputes the run KPIs of the buckets it touched, from all raw rows of
   those buckets (latest run row per run_id, one turn per (run_id, tour)), with
   the same code as the batch table;
3. overwrites exactly those bucket partitions of the gold table (dynamic
   partition overwrite is the upsert).

A late run row, a re-logged run or turns arriving before their run therefore
replace the earlier result of that run, and the final table equals the batch
run KPI table whatever the batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace.functions.ordered import BUCKET, with_bucket
from gridtrace.operators import gold, silver
from gridtrace.session import path_exists
from gridtrace.sources.schemas import RUN_SCHEMA, TURN_SCHEMA
from gridtrace.streaming.ingest import StreamPaths, _run_until_caught_up, read_stream

DEFAULT_BUCKETS = 64
REFRESH_COLUMNS = [
    "run_id", "variante", "typologie", "success", "turns", "deplacements_inutiles", "coups_bloques",
    "latence_p95_ms", "distance_or_moyenne", "taux_or_ramasse", "surcout_trajectoire",
]


def _bucket(n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("run_id")), F.lit(n)).cast("int")


def _refresh_batch(spark: SparkSession, root: str, n_buckets: int):
    raw_runs, raw_turns, gold_path = f"{root}/raw_runs", f"{root}/raw_turns", f"{root}/run_kpis"
    run_cols = [f.name for f in RUN_SCHEMA.fields]
    turn_cols = [f.name for f in TURN_SCHEMA.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id))
        runs = batch.where(F.col("_kind") == "run").select("_run.*", "bucket", "batch_id")
        turns = batch.where(F.col("_kind") == "turn").select("_turn.*", "bucket", "batch_id")
        # Each use of the batch reads all its files, so nothing here samples or lists its rows first.  Writing by bucket
        # sorts each task's rows; rebalancing by size keeps that small, and turn blocks let it split a very long run.
        for df, keys, path in ((runs, ["bucket"], raw_runs), (with_bucket(turns, "tour"), ["bucket", BUCKET], raw_turns)):
            (df.hint("rebalance", *keys).drop(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("bucket", "batch_id").parquet(path))
        touched = [b for b in range(n_buckets)
                   if any(path_exists(spark, f"{path}/bucket={b}/batch_id={batch_id}") for path in (raw_runs, raw_turns))]
        if not touched:
            return
        all_runs = _read_raw(spark, raw_runs, RUN_SCHEMA).where(F.col("bucket").isin(touched))
        all_turns = _read_raw(spark, raw_turns, TURN_SCHEMA).where(F.col("bucket").isin(touched))
        kpis = gold.run_kpis(silver.silver_runs(all_runs.select(*run_cols)),
                             silver.silver_turns_bucketed(all_turns.select(*turn_cols)))
        (kpis.withColumn("bucket", _bucket(n_buckets))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(gold_path))

    return handle


def _read_raw(spark: SparkSession, path: str, schema) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType()),
                                         T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def gold_incremental_refresh(spark: SparkSession, runs_source: str, turns_source: str, root: str,
                             n_buckets: int = DEFAULT_BUCKETS,
                             max_files_per_trigger: int | None = None) -> None:
    """Process every landed file of both streams, upserting run KPIs by run_id."""
    root = root.rstrip("/")
    runs = read_stream(spark, runs_source, RUN_SCHEMA, max_files_per_trigger)
    turns = read_stream(spark, turns_source, TURN_SCHEMA, max_files_per_trigger)
    run_struct = F.struct(*[F.col(f.name) for f in RUN_SCHEMA.fields])
    turn_struct = F.struct(*[F.col(f.name) for f in TURN_SCHEMA.fields])
    null_run = F.lit(None).cast(RUN_SCHEMA)
    null_turn = F.lit(None).cast(TURN_SCHEMA)
    merged = (runs.select(F.lit("run").alias("_kind"), _bucket(n_buckets).alias("bucket"),
                          run_struct.alias("_run"), null_turn.alias("_turn"))
              .unionByName(turns.select(F.lit("turn").alias("_kind"), _bucket(n_buckets).alias("bucket"),
                                        null_run.alias("_run"), turn_struct.alias("_turn"))))
    paths = StreamPaths.under(root)
    query = (merged.writeStream.option("checkpointLocation", paths.checkpoint)
             .foreachBatch(_refresh_batch(spark, root, n_buckets))
             .trigger(availableNow=True).start())
    _run_until_caught_up(query)


def refreshed_run_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The current gold run table kept by :func:`gold_incremental_refresh`."""
    return spark.read.parquet(f"{root.rstrip('/')}/run_kpis").select(*REFRESH_COLUMNS)
