"""Where the steps on the way to the first gold went: invalid answers, blocked moves and detours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.ordered import BUCKET, join_per_key, with_bucket
from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.operators import grid
from gridtrace.operators.paths import gold_distances
from gridtrace.session import ensure_checkpoint_dir

# Maps whose distances (one number per cell) may be broadcast; beyond, AQE splits the runs of frequent maps.
MAX_BROADCAST_MAPS = 10_000


def _cell(row: Column, col: Column) -> Column:
    """A cell as one number, also for positions off the map."""
    return row.cast("long") * F.lit(1 << 32) + col


def lost_steps(silver_runs: DataFrame, silver_turns: DataFrame, cells: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Turns up to a run's first gold (all, if it found none), split by what became of them.

    A detour is what a walked step costs beyond the one step it could have saved:
    1 plus the change of the distance to the nearest gold of the map as given.
    ``detours`` is NULL if a walked step touches a cell from which no gold can be
    reached.  Each run carries its map's distances, at most one per cell, so turns
    are read once and summed per block where they are; only the sums of a run's
    blocks are brought together.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    entry = F.struct(_cell(F.col("r"), F.col("c")), F.col("distance"))
    distances = gold_distances(cells).groupBy("map_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_left")).checkpoint()
    runs = grid.runs_with_map(silver_runs, cells).select("run_id", "map_id")
    runs = runs.join(broadcast_if_small(distances, MAX_BROADCAST_MAPS), "map_id", "left")
    turns = silver_turns if BUCKET in silver_turns.columns else with_bucket(silver_turns, "tour")
    first_gold = F.min(F.when(F.col("or_ramasse"), F.col("tour")))
    turns = (turns.withColumn("_first_gold", first_gold.over(Window.partitionBy("run_id", BUCKET)))
                  .where(F.col("_first_gold").isNull() | (F.col("tour") <= F.col("_first_gold"))))
    turns = (join_per_key(turns, runs.select("run_id", "_left"), "run_id", blocks)
             .withColumn("_before", F.element_at("_left", _cell(F.col("pos_avant_row"), F.col("pos_avant_col"))))
             .withColumn("_after", F.element_at("_left", _cell(F.col("pos_apres_row"), F.col("pos_apres_col")))))
    walked = F.col("direction").isNotNull() & ~F.col("bloque")
    detour = 1 + F.col("_after") - F.col("_before")
    per_block = turns.groupBy("run_id", BUCKET).agg(
        F.min("_first_gold").alias("_first_gold"), F.count("*").alias("n_tours"),
        F.min(F.struct("tour", "_before")).alias("_start"), F.max(F.struct("tour", "_after")).alias("_end"),
        F.count_if(F.col("direction").isNull()).alias("invalides"), F.count_if("bloque").alias("bloques"),
        F.sum(F.when(walked, detour)).alias("detours"), F.count_if(walked & detour.isNull()).alias("_unknown"))
    # A long run has several blocks; those that begin after its first gold don't count.
    per_block = per_block.withColumn("_first_gold", F.min("_first_gold").over(Window.partitionBy("run_id")))
    return per_block.where(F.col("_first_gold").isNull() | (F.col("_start.tour") <= F.col("_first_gold"))).groupBy("run_id").agg(
        F.sum("n_tours").alias("n_tours"), F.min("_start")["_before"].alias("pas_min"), F.max("_end")["_after"].alias("pas_restants"),
        F.sum("invalides").alias("invalides"), F.sum("bloques").alias("bloques"),
        F.when(F.sum("_unknown") == 0, F.coalesce(F.sum("detours"), F.lit(0))).alias("detours"))
