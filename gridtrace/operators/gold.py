"""Gold layer: per-run KPIs, scenario-by-variant KPIs and rolling distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.functions.columns import as_int01, ratio
from gridtrace.functions.ordered import block_columns, join_per_key, with_preceding
from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.operators.silver import SILVER_CTES_SQL

RUN_KPI_COLUMNS = [
    "run_id", "horodatage", "cerveau", "modele", "rayon_vision", "variante", "typologie", "seed",
    "objectif", "max_turns", "n_or_initial", "n_or_accessible", "pas_optimaux", "success",
    "turns", "ors_ramasses", "invalides", "latence_moyenne_ms", "deplacements_inutiles",
    "coups_bloques", "latence_p95_ms", "distance_or_moyenne", "taux_or_ramasse",
    "taux_or_accessible_ramasse", "pas_par_piece", "surcout_trajectoire",
]

SCENARIO_KEYS = ["typologie", "variante", "cerveau", "rayon_vision", "modele"]
SCENARIO_COLUMNS = SCENARIO_KEYS + [
    "n_runs", "taux_reussite", "taux_or_ramasse", "taux_or_accessible_ramasse",
    "pas_par_piece_moyen", "surcout_trajectoire_moyen", "deplacements_inutiles_moyens",
    "coups_bloques_moyens", "invalides_moyens", "latence_moyenne_ms", "latence_p95_ms",
    "editeur", "n_parametres_mds", "classe_taille",
]


def turn_measures(silver_turns: DataFrame) -> DataFrame:
    """Per-run turn aggregates; partial aggregation runs before the shuffle.

    ``percentile`` is exact with linear interpolation at 0.95*(n-1); its
    buffer is a value->count map, so it merges across tasks like a sum.
    """
    return silver_turns.groupBy("run_id").agg(
        F.count_if(F.col("deplacement_inutile")).alias("deplacements_inutiles"),
        F.count_if(F.col("bloque")).alias("coups_bloques"),
        F.percentile(F.col("latence_ms"), F.lit(0.95)).alias("latence_p95_ms"),
        F.avg("distance_or").alias("distance_or_moyenne"),
    )


def run_kpis(silver_runs: DataFrame, silver_turns: DataFrame) -> DataFrame:
    """Silver runs left-joined with their turn aggregates, plus guarded ratios.

    Runs without turns keep NULL turn measures (not 0); turns without a run
    are dropped by the left join.
    """
    joined = silver_runs.join(turn_measures(silver_turns), "run_id", "left")
    return joined.select(
        *[c for c in RUN_KPI_COLUMNS[:22]],
        ratio(F.col("ors_ramasses"), F.col("n_or_initial")).alias("taux_or_ramasse"),
        ratio(F.col("ors_ramasses"), F.col("n_or_accessible")).alias("taux_or_accessible_ramasse"),
        F.when(F.col("ors_ramasses") > 0, ratio(F.col("turns"), F.col("ors_ramasses")))
         .alias("pas_par_piece"),
        F.when(F.col("success") & (F.col("pas_optimaux") > 0),
               ratio(F.col("turns"), F.col("pas_optimaux"))).alias("surcout_trajectoire"),
    )


def scenario_variant_kpis(run_kpis: DataFrame, registry: DataFrame) -> DataFrame:
    """KPIs per (typologie, variante, cerveau, rayon_vision, modele) plus model facts.

    Means are of run values (each run weighs the same) and skip NULLs; the p95
    roll-up is the maximum of the run p95s, not a pooled quantile.  The model
    referential is matched exactly on ``modele``; its size is checked before
    it is broadcast.
    """
    agg = run_kpis.groupBy(*SCENARIO_KEYS).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg(as_int01(F.col("success"))).alias("taux_reussite"),
        F.avg("taux_or_ramasse").alias("taux_or_ramasse"),
        F.avg("taux_or_accessible_ramasse").alias("taux_or_accessible_ramasse"),
        F.avg("pas_par_piece").alias("pas_par_piece_moyen"),
        F.avg("surcout_trajectoire").alias("surcout_trajectoire_moyen"),
        F.avg("deplacements_inutiles").alias("deplacements_inutiles_moyens"),
        F.avg("coups_bloques").alias("coups_bloques_moyens"),
        F.avg("invalides").alias("invalides_moyens"),
        F.avg("latence_moyenne_ms").alias("latence_moyenne_ms"),
        F.max("latence_p95_ms").alias("latence_p95_ms"),
    )
    models = broadcast_if_small(
        registry.select("modele", "editeur", "n_parametres_mds", "classe_taille"))
    return agg.join(models, "modele", "left").select(*SCENARIO_COLUMNS)


def rolling_gold_distance(silver_runs: DataFrame, silver_turns_bucketed: DataFrame,
                          blocks: DataFrame | None = None) -> DataFrame:
    """Three-turn rolling mean of the gold distance, per turn of every known run.

    Turns with a NULL distance are removed first, so the frame counts only
    surviving rows.  The frame is computed per (run, turn block), which keeps
    a very long run spread over many tasks; with ``blocks`` of the long runs the
    join with the run keeps it spread.
    """
    kept = silver_turns_bucketed.where(F.col("distance_or").isNotNull()).select(
        "run_id", "tour", "distance_or", *block_columns(silver_turns_bucketed))
    framed = with_preceding(kept, "run_id", "tour", ["distance_or"], k=2, out="_prev")
    total = F.aggregate(F.col("_prev"), F.lit(0).cast("long"),
                        lambda acc, x: acc + x["distance_or"].cast("long"))
    framed = framed.withColumn(
        "distance_glissante_3",
        (total + F.col("distance_or")).cast("double") / (F.size("_prev") + 1).cast("double"))
    runs = silver_runs.select("run_id", "typologie", "variante")
    return (join_per_key(framed, runs, "run_id", blocks)
                  .select("typologie", "variante", "run_id", "tour", "distance_or",
                          "distance_glissante_3"))


# Reference SQL (DuckDB dialect) over the bronze tables and the model registry.
RUN_KPIS_BODY_SQL = """
SELECT r.run_id, horodatage, cerveau, modele, rayon_vision, variante, typologie, seed, objectif,
       max_turns, n_or_initial, n_or_accessible, pas_optimaux, success, turns, ors_ramasses,
       invalides, latence_moyenne_ms, t.deplacements_inutiles, t.coups_bloques, t.latence_p95_ms,
       t.distance_or_moyenne,
       ors_ramasses::DOUBLE / nullif(n_or_initial, 0) AS taux_or_ramasse,
       ors_ramasses::DOUBLE / nullif(n_or_accessible, 0) AS taux_or_accessible_ramasse,
       CASE WHEN ors_ramasses > 0 THEN turns::DOUBLE / ors_ramasses END AS pas_par_piece,
       CASE WHEN success AND pas_optimaux > 0 THEN turns::DOUBLE / pas_optimaux END AS surcout_trajectoire
FROM silver_runs r LEFT JOIN (
  SELECT run_id, count(*) FILTER (WHERE deplacement_inutile) AS deplacements_inutiles,
         count(*) FILTER (WHERE bloque) AS coups_bloques,
         quantile_cont(latence_ms, 0.95) AS latence_p95_ms, avg(distance_or) AS distance_or_moyenne
  FROM silver_turns GROUP BY run_id) t ON r.run_id = t.run_id
"""

SCENARIO_BODY_SQL = """
SELECT a.typologie, a.variante, a.cerveau, a.rayon_vision, a.modele, n_runs, taux_reussite,
       taux_or_ramasse, taux_or_accessible_ramasse, pas_par_piece_moyen, surcout_trajectoire_moyen,
       deplacements_inutiles_moyens, coups_bloques_moyens, invalides_moyens, latence_moyenne_ms,
       latence_p95_ms, m.editeur, m.n_parametres_mds, m.classe_taille
FROM (
  SELECT typologie, variante, cerveau, rayon_vision, modele, count(*) AS n_runs,
         avg(success::INT) AS taux_reussite, avg(taux_or_ramasse) AS taux_or_ramasse,
         avg(taux_or_accessible_ramasse) AS taux_or_accessible_ramasse,
         avg(pas_par_piece) AS pas_par_piece_moyen, avg(surcout_trajectoire) AS surcout_trajectoire_moyen,
         avg(deplacements_inutiles) AS deplacements_inutiles_moyens,
         avg(coups_bloques) AS coups_bloques_moyens, avg(invalides) AS invalides_moyens,
         avg(latence_moyenne_ms) AS latence_moyenne_ms, max(latence_p95_ms) AS latence_p95_ms
  FROM run_kpis GROUP BY ALL) a
LEFT JOIN model_registry m ON a.modele = m.modele
"""

ROLLING_BODY_SQL = """
SELECT r.typologie, r.variante, t.run_id, t.tour, t.distance_or,
       avg(t.distance_or) OVER (PARTITION BY t.run_id ORDER BY t.tour
                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS distance_glissante_3
FROM (SELECT * FROM silver_turns WHERE distance_or IS NOT NULL) t
JOIN silver_runs r ON r.run_id = t.run_id
"""

GOLD_CTES_SQL = (f"{SILVER_CTES_SQL}, run_kpis AS ({RUN_KPIS_BODY_SQL}), "
                 f"scenario_variant_kpis AS ({SCENARIO_BODY_SQL}), "
                 f"rolling_gold_distance AS ({ROLLING_BODY_SQL})")

RUN_KPIS_SQL = f"WITH {SILVER_CTES_SQL} {RUN_KPIS_BODY_SQL}"
SCENARIO_VARIANT_KPIS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM scenario_variant_kpis"
ROLLING_GOLD_DISTANCE_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM rolling_gold_distance"
