"""Stretches of turns in which a player repeats the same blocked move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.ordered import BUCKET, DEFAULT_BUCKET_SIZE


def stuck_episodes(silver_runs: DataFrame, silver_turns_bucketed: DataFrame) -> DataFrame:
    """Longest series of two turns or more with the same blocked move from the same cell.

    Series are found inside blocks of turns.  Only those that touch a block's
    border, at most two per block, are then put together per run, so one very
    long run stays spread over tasks.
    """
    move = ["direction", "pos_avant_row", "pos_avant_col"]
    blocked = silver_turns_bucketed.where("bloque").select("run_id", BUCKET, "tour", *move, "raison")
    # Consecutive turns of one move keep the same difference between turn number and rank.
    series = F.col("tour") - F.row_number().over(Window.partitionBy("run_id", BUCKET, *move).orderBy("tour"))
    whole = Window.partitionBy("run_id", BUCKET, *move, "series")
    parts = blocked.withColumn("series", series).withColumns({"first": F.min("tour").over(whole), "last": F.max("tour").over(whole)})

    opens = F.col(BUCKET) * DEFAULT_BUCKET_SIZE
    at_border = (F.col("first") == opens) | (F.col("last") == opens + DEFAULT_BUCKET_SIZE - 1)
    borders = parts.where((F.col("tour") == F.col("first")) & at_border).select("run_id", BUCKET, "first", "last", F.struct(*move).alias("move"))
    in_run = Window.partitionBy("run_id").orderBy("first")
    continues = F.coalesce((F.lag("last").over(in_run) == F.col("first") - 1) & (F.lag("move").over(in_run) == F.col("move")), F.lit(False))
    started = F.last(F.when(~F.col("continues"), F.col("first")), ignorenulls=True).over(in_run.rowsBetween(Window.unboundedPreceding, 0))
    joined = (borders.withColumn("continues", continues).withColumn("started", started)
                     .where("continues").select("run_id", BUCKET, "first", "started"))

    episodes = (parts.join(joined, ["run_id", BUCKET, "first"], "left")
                     .groupBy("run_id", F.coalesce("started", "first").alias("tour_debut"), *move)
                     .agg(F.max("tour").alias("tour_fin"), F.count("*").alias("n_tours"), F.count_distinct("raison").alias("n_raisons"))
                     .where(F.col("n_tours") >= 2))
    return episodes.join(silver_runs.select("run_id", "typologie", "variante"), "run_id", "left").select(
        "run_id", "tour_debut", "tour_fin", "n_tours", "direction", F.col("pos_avant_row").alias("row"),
        F.col("pos_avant_col").alias("col"), "n_raisons", "typologie", "variante")
