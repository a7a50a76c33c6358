"""A forecast, after ten turns, of whether a game will be won.

Older games teach a boosted-tree model, the latest fifth is judged by it.  All
that a forecast reads is known after turn 10: the game's settings and its
first ten turns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEN_TURNS = 10
NAMES = ["cerveau", "modele", "typologie", "objectif"]
SETTINGS = ["rayon_vision", "taille_carte", "n_or_initial", "n_ennemis", "max_turns", "iteration", "memoire"]
MISSING = -1.0  # no setting and no distance is negative


def early_games(silver_runs: DataFrame, silver_turns: DataFrame) -> DataFrame:
    """Games that went beyond turn 10, with ``success``, their settings and what their first ten turns showed."""
    early = F.col("tour").between(1, SEEN_TURNS)
    seen = lambda value: F.when(early, value)
    last = F.max(seen(F.struct("tour", "distance_or", "ors_restants", "pos_apres_row", "pos_apres_col")))
    opening = silver_turns.where(F.col("tour") <= SEEN_TURNS + 1).groupBy("run_id").agg(
        F.count_if(early & F.col("or_ramasse")).alias("golds"), F.count_if(early & F.col("bloque")).alias("blocked"),
        F.count_if(early & F.col("direction").isNull()).alias("invalid"), F.count_if(early & F.col("deplacement_inutile")).alias("useless"),
        F.size(F.collect_set(seen(F.struct("pos_apres_row", "pos_apres_col")))).alias("places"),
        F.min(seen(F.col("distance_or"))).alias("nearest"), F.max(seen(F.col("latence_ms"))).alias("slowest"),
        last["distance_or"].alias("distance"), last["ors_restants"].alias("golds_left"))
    went_on = silver_turns.where(F.col("tour") > SEEN_TURNS).select("run_id").distinct()
    shown = [name for name in opening.columns if name != "run_id"]
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(MISSING)).alias(name)
    return (silver_runs.join(went_on, "run_id").join(opening, "run_id", "left")
                       .select("run_id", "horodatage", "success", *[F.coalesce(name, F.lit("")).alias(name) for name in NAMES],
                               *map(number, [*SETTINGS, *shown])))


def with_position(games: DataFrame) -> DataFrame:
    """Number games from 0 by time and run id, without one task that sorts them all: a sorted range per task, then its offset."""
    ordered = games.orderBy("horodatage", "run_id").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33)
    offsets, before = [], 0
    for row in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect():  # one row per task
        offsets.append((row["part"], before - (row["part"] << 33)))
        before += row["n"]
    start = games.sparkSession.createDataFrame(offsets, "_part long, _start long")
    return (ordered.withColumn("_part", part).join(F.broadcast(start), "_part")
                   .withColumn("position", F.col("_row") + F.col("_start")).drop("_row", "_part", "_start"))


def learn(games: DataFrame) -> PipelineModel:
    """A model that adds ``probability`` to games; games must show both outcomes."""
    numbers = [name for name, kind in games.dtypes if kind == "double"]
    codes = [f"{name}_code" for name in NAMES]
    return Pipeline(stages=[
        StringIndexer(inputCols=NAMES, outputCols=codes, handleInvalid="keep"),
        VectorAssembler(inputCols=[*codes, *numbers], outputCol="features"),
        GBTClassifier(labelCol="won", maxDepth=4, maxIter=20, stepSize=0.2, maxBins=128, minInstancesPerNode=10, seed=1),
    ]).fit(games.withColumn("won", F.col("success").cast("double")))


def early_stop_forecast(games: DataFrame, model_folder: str) -> DataFrame:
    """``probabilite`` of success for the latest fifth of ``games``, by a model learned from the others.

    The model is written to ``model_folder``; ``PipelineModel.load`` reads it to judge
    new games from :func:`early_games`.  Where the past shows one outcome only, there is
    nothing to learn and no model: its share of successes, 1/2 without any game, is the forecast.
    """
    placed = with_position(games)
    n = placed.count()
    past, judged = placed.where(F.col("position") < n - n // 5), placed.where(F.col("position") >= n - n // 5)
    share = past.agg(F.avg(F.col("success").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return judged.select("run_id", "success", F.lit(0.5 if share is None else share).alias("probabilite"))
    learn(past.drop("position")).write().save(model_folder)
    told = PipelineModel.load(model_folder).transform(judged.drop("position"))
    return told.select("run_id", "success", vector_to_array("probability")[1].alias("probabilite"))
