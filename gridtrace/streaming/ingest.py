"""Structured Streaming over landing folders of bronze files.

Every job reads its folder as a file stream with the fixed schema, keeps its
progress in a checkpoint folder (which files were seen, operator state) and
writes through a sink that commits each micro-batch once.  Stopping and
restarting a job neither loses nor repeats rows, and a trigger only reads
files it has not seen yet.  ``trigger(availableNow=True)`` processes the
backlog in bounded micro-batches and stops; the same code runs as a
continuous query with a processing-time trigger.

De-duplication keys live in the state store for the life of the job, so a
copy landing late, after any number of newer files, is still recognised.
Keys are kept compact: a SHA-256 of the full row for run rows, the
(run_id, tour) pair for turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.functions.columns import utc_date, variant_key
from gridtrace.operators import responses as response_ops
from gridtrace.session import is_file
from gridtrace.sources.schemas import RESPONSE_SCHEMA, RUN_SCHEMA, TURN_SCHEMA


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def stream_source(spark: SparkSession, source: str) -> str:
    """A folder as is; a single file as a glob matching exactly that file.

    The file source discovers partitions from the folder above the files, so a
    lone file is given as a pattern (its last character in brackets).
    """
    source = source.rstrip("/")
    if is_file(spark, source):
        return f"{source[:-1]}[{source[-1]}]"
    return source


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream with a fixed schema (no inference, versions by name)."""
    source = stream_source(spark, source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run_until_caught_up(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def full_row_key(columns: list[str]) -> F.Column:
    """SHA-256 of a row's canonical JSON, times to the microsecond: equal rows, equal key."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), exact), 256)


def runs_stream_ingest(spark: SparkSession, source: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None) -> None:
    """Append each distinct full run row once to the silver folder.

    Rows of one run_id that differ in any column are all kept: choosing the
    latest belongs to the silver run table.
    """
    columns = [f.name for f in RUN_SCHEMA.fields]
    rows = read_stream(spark, source, RUN_SCHEMA, max_files_per_trigger)
    distinct = rows.withColumn("_row_key", full_row_key(columns)).dropDuplicates(["_row_key"]) \
                   .select(*columns)
    query = (distinct.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start(paths.output))
    _run_until_caught_up(query)


def turns_stream_ingest(spark: SparkSession, source: str, paths: StreamPaths,
                        max_files_per_trigger: int | None = None) -> None:
    """Append one row per (run_id, tour) to the silver folder; re-landed copies are dropped.

    State is keyed by (run_id, tour), so a very long run spreads over all
    state partitions and is kept whole.
    """
    columns = [f.name for f in TURN_SCHEMA.fields]
    rows = read_stream(spark, source, TURN_SCHEMA, max_files_per_trigger)
    distinct = rows.dropDuplicates(["run_id", "tour"]).select(*columns)
    query = (distinct.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start(paths.output))
    _run_until_caught_up(query)


def responses_stream_parse(spark: SparkSession, source: str, paths: StreamPaths,
                           max_files_per_trigger: int | None = None) -> None:
    """Parse responses as they land and append validated decisions."""
    rows = read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger)
    decisions = response_ops.decision_parse_batch(rows)
    query = (decisions.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start(paths.output))
    _run_until_caught_up(query)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_activity_stream(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Per UTC day and variant: rows, distinct runs and successes, late rows included.

    Two queries share the run stream: one counts rows and successes, one
    counts distinct (day, variant, run) keys after a stateful
    de-duplication.  Both keep complete results (one row per day and
    variant) and overwrite them on every micro-batch, so a late row updates
    its day and a replayed batch rewrites the same result.
    """
    root = root.rstrip("/")
    rows = read_stream(spark, source, RUN_SCHEMA, max_files_per_trigger)
    keyed = rows.select(utc_date(F.col("horodatage")).alias("jour"), variant_key().alias("variante"),
                        "run_id", "success")
    lines = keyed.groupBy("jour", "variante").agg(
        F.count(F.lit(1)).alias("n_lignes"), F.count_if(F.col("success")).alias("n_succes"))
    runs = (keyed.select("jour", "variante", "run_id").dropDuplicates(["jour", "variante", "run_id"])
            .where(F.col("run_id").isNotNull())
            .groupBy("jour", "variante").agg(F.count(F.lit(1)).alias("n_runs")))
    for name, agg in (("lines", lines), ("runs", runs)):
        query = (agg.writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{root}/checkpoint_{name}")
                 .foreachBatch(_overwrite_sink(f"{root}/{name}"))
                 .trigger(availableNow=True).start())
        _run_until_caught_up(query)


def daily_activity_result(spark: SparkSession, root: str) -> DataFrame:
    root = root.rstrip("/")
    lines = spark.read.parquet(f"{root}/lines")
    runs = spark.read.parquet(f"{root}/runs")
    return (lines.join(runs, ["jour", "variante"], "left")
            .select("jour", "variante", "n_lignes",
                    F.coalesce(F.col("n_runs"), F.lit(0)).cast("long").alias("n_runs"), "n_succes"))
