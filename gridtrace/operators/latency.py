"""Decision latency over time from small daily summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.functions.columns import utc_date
from gridtrace.functions.ordered import join_per_key

WINDOW_DAYS = 30
SKETCH_SIZE = 2_000  # keeps ranks within about 0.2 % of the true ones; a summary takes some tens of kilobytes


def summary(column: str) -> tuple[Column, Column]:
    """The number of values and their mergeable quantile summary."""
    return F.count(column), F.kll_sketch_agg_bigint(column, SKETCH_SIZE)


def daily_latency(silver_runs: DataFrame, silver_turns: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """``variante, jour, n, sketch``: one mergeable quantile summary per variant and UTC day."""
    days = silver_runs.select("run_id", "variante", utc_date(F.col("horodatage")).alias("jour"))
    n, sketch = summary("latence_ms")
    return join_per_key(silver_turns, days, "run_id", blocks).groupBy("variante", "jour").agg(n.alias("n"), sketch.alias("sketch"))


def latency_trend(daily: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Median and p95 latency of the ``window_days`` days up to each day with turns, from the summaries alone."""
    reached = F.explode(F.sequence("jour", F.date_add("jour", window_days - 1)))
    spread = daily.select("variante", "n", "sketch", reached.alias("jour")).join(daily.select("variante", "jour"), ["variante", "jour"])
    merged = spread.groupBy("variante", "jour").agg(F.sum("n").alias("n_tours"), F.kll_merge_agg_bigint("sketch").alias("_all"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("_all", F.lit(q))
    return merged.select("variante", "jour", "n_tours", quantile(0.5).alias("p50_ms"), quantile(0.95).alias("p95_ms"))
