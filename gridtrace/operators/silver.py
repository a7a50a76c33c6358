"""Silver layer: deduplicated, version-absorbed runs and enriched turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.columns import NO_MODEL, variant_key
from gridtrace.functions.ordered import (
    BUCKET, LONG, flag_long_keys, keep_first_per_position, long_keys, with_preceding,
)

SILVER_RUN_COLUMNS = [
    "run_id", "schema_version", "horodatage", "cerveau", "modele", "rayon_vision", "variante",
    "typologie", "seed", "taille_carte", "n_or_initial", "n_ennemis", "max_turns", "objectif",
    "pas_optimaux", "n_or_accessible", "iteration", "memoire", "success", "turns",
    "ors_ramasses", "invalides", "duree_ms", "latence_moyenne_ms",
]

TURN_COLUMNS = [
    "run_id", "schema_version", "tour", "direction", "raison", "latence_ms", "bouge",
    "or_ramasse", "pos_avant_row", "pos_avant_col", "pos_apres_row", "pos_apres_col",
    "distance_or", "ors_restants",
]
SILVER_TURN_COLUMNS = TURN_COLUMNS + ["distance_or_prec", "deplacement_inutile", "bloque"]


# Columns that make the choice among rows tied on horodatage deterministic.
RUN_TIEBREAK_COLUMNS = [
    "cerveau", "modele", "rayon_vision", "typologie", "seed", "taille_carte", "n_or_initial",
    "n_ennemis", "max_turns", "objectif", "pas_optimaux", "n_or_accessible", "iteration",
    "memoire", "success", "turns", "ors_ramasses", "invalides", "duree_ms", "latence_moyenne_ms",
]


def latest_run_rows(runs: DataFrame) -> DataFrame:
    """One bronze row per run_id: the latest ``horodatage`` (re-logged games win).

    Rows tied on ``horodatage`` are copies of one landing; later sort keys only
    make the choice deterministic.  Spark plans this as a per-partition
    group limit before the shuffle, so duplicates are cut map-side.
    """
    w = Window.partitionBy("run_id").orderBy(
        F.col("horodatage").desc_nulls_last(), F.col("schema_version").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in RUN_TIEBREAK_COLUMNS])
    return (runs.where(F.col("run_id").isNotNull())
                .withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == 1).drop("_rn"))


def silver_runs(runs: DataFrame) -> DataFrame:
    """Latest row per run, old contract versions absorbed, variant key added.

    ``modele`` NULL becomes 'aucun' (the referential row of algorithmic
    brains), ``n_or_accessible`` falls back to ``n_or_initial`` (v1 rows),
    ``memoire`` to false; ``variante`` is built from the raw model.
    """
    latest = latest_run_rows(runs)
    return latest.select(
        "run_id", "schema_version", "horodatage", "cerveau",
        F.coalesce(F.col("modele"), F.lit(NO_MODEL)).alias("modele"),
        "rayon_vision",
        variant_key().alias("variante"),
        "typologie", "seed", "taille_carte", "n_or_initial", "n_ennemis", "max_turns", "objectif",
        "pas_optimaux",
        F.coalesce(F.col("n_or_accessible"), F.col("n_or_initial")).alias("n_or_accessible"),
        "iteration",
        F.coalesce(F.col("memoire"), F.lit(False)).alias("memoire"),
        "success", "turns", "ors_ramasses", "invalides", "duree_ms", "latence_moyenne_ms",
    )


def turn_tiebreak():
    """Deterministic choice among differing rows of one (run_id, tour): newest
    writer first, then every column in a fixed order."""
    return [F.col("schema_version").desc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in (
            "latence_ms", "direction", "raison", "bouge", "or_ramasse", "pos_avant_row",
            "pos_avant_col", "pos_apres_row", "pos_apres_col", "distance_or", "ors_restants")]


def dedup_turns(turns: DataFrame) -> DataFrame:
    """One row per (run_id, tour); keeps the position-bucket column for reuse."""
    clean = turns.where(F.col("run_id").isNotNull() & F.col("tour").isNotNull())
    return keep_first_per_position(clean, "run_id", "tour", turn_tiebreak())


def useless_move(direction, or_ramasse, distance, previous):
    """Three-valued "useless move" flag; the first matching rule wins."""
    return (F.when(direction.isNull(), F.lit(None))
             .when(or_ramasse, F.lit(False))
             .when(distance.isNull(), F.lit(None))
             .when(previous.isNull(), F.lit(None))
             .otherwise(distance >= previous)
             .cast("boolean"))


def silver_turns_bucketed(turns: DataFrame) -> DataFrame:
    """Silver turns, still carrying the bucket column of their partitioning
    and the flag of runs longer than one block (found on the raw turns)."""
    dedup = flag_long_keys(dedup_turns(turns), "run_id", long_keys(turns, "run_id", "tour"))
    with_prev = with_preceding(dedup, "run_id", "tour", ["distance_or"], k=1, out="_prev")
    prec = F.element_at(F.col("_prev"), -1)["distance_or"]
    enriched = with_prev.withColumn(
        "distance_or_prec", F.when(F.size("_prev") > 0, prec).cast("int"))
    enriched = enriched.withColumn(
        "deplacement_inutile",
        useless_move(F.col("direction"), F.col("or_ramasse"), F.col("distance_or"),
                     F.col("distance_or_prec")))
    enriched = enriched.withColumn("bloque", F.col("direction").isNotNull() & ~F.col("bouge"))
    return enriched.select(*SILVER_TURN_COLUMNS, BUCKET, LONG)


def silver_turns(turns: DataFrame) -> DataFrame:
    """One row per (run_id, tour) with previous distance, useless-move and blocked flags.

    The previous distance is that of the kept row with the next lower turn of
    the same run (turn numbers may have gaps).  Turns of runs without a run
    row are kept.
    """
    return silver_turns_bucketed(turns).select(*SILVER_TURN_COLUMNS)


# Reference SQL (DuckDB dialect) over the bronze tables, used to test the
# DataFrame code above.  Same tie-breaks as the DataFrame code.
SILVER_RUNS_SQL = """
SELECT run_id, schema_version, horodatage, cerveau, coalesce(modele, 'aucun') AS modele, rayon_vision,
       cerveau || coalesce('_r' || CAST(rayon_vision AS VARCHAR), '') || coalesce('_' || modele, '') AS variante,
       typologie, seed, taille_carte, n_or_initial, n_ennemis, max_turns, objectif, pas_optimaux,
       coalesce(n_or_accessible, n_or_initial) AS n_or_accessible, iteration,
       coalesce(memoire, false) AS memoire, success, turns, ors_ramasses, invalides, duree_ms,
       latence_moyenne_ms
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY horodatage DESC NULLS LAST,
         schema_version DESC NULLS LAST, cerveau NULLS FIRST, modele NULLS FIRST,
         rayon_vision NULLS FIRST, typologie NULLS FIRST, seed NULLS FIRST, taille_carte NULLS FIRST,
         n_or_initial NULLS FIRST, n_ennemis NULLS FIRST, max_turns NULLS FIRST, objectif NULLS FIRST,
         pas_optimaux NULLS FIRST, n_or_accessible NULLS FIRST, iteration NULLS FIRST,
         memoire NULLS FIRST, success NULLS FIRST, turns NULLS FIRST, ors_ramasses NULLS FIRST,
         invalides NULLS FIRST, duree_ms NULLS FIRST, latence_moyenne_ms NULLS FIRST) AS rn
  FROM game_runs WHERE run_id IS NOT NULL) ranked
WHERE rn = 1
"""

SILVER_TURNS_SQL = """
SELECT run_id, schema_version, tour, direction, raison, latence_ms, bouge, or_ramasse,
       pos_avant_row, pos_avant_col, pos_apres_row, pos_apres_col, distance_or, ors_restants,
       distance_or_prec,
       CASE WHEN direction IS NULL THEN NULL WHEN or_ramasse THEN false
            WHEN distance_or IS NULL THEN NULL WHEN distance_or_prec IS NULL THEN NULL
            ELSE distance_or >= distance_or_prec END AS deplacement_inutile,
       (direction IS NOT NULL AND NOT bouge) AS bloque
FROM (
  SELECT *, lag(distance_or) OVER (PARTITION BY run_id ORDER BY tour) AS distance_or_prec
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, tour ORDER BY schema_version DESC NULLS FIRST,
           latence_ms ASC NULLS FIRST, direction ASC NULLS FIRST, raison ASC NULLS FIRST,
           bouge ASC NULLS FIRST, or_ramasse ASC NULLS FIRST, pos_avant_row ASC NULLS FIRST,
           pos_avant_col ASC NULLS FIRST, pos_apres_row ASC NULLS FIRST, pos_apres_col ASC NULLS FIRST,
           distance_or ASC NULLS FIRST, ors_restants ASC NULLS FIRST) AS rn
    FROM game_turns WHERE run_id IS NOT NULL AND tour IS NOT NULL) d
  WHERE rn = 1) p
"""

SILVER_CTES_SQL = f"silver_runs AS ({SILVER_RUNS_SQL}), silver_turns AS ({SILVER_TURNS_SQL})"
