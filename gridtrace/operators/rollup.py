"""Run roll-ups rebuilt from turn logs, cross-checks against run rows, and the run matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtrace.functions.columns import TYPOLOGIES, as_int01, ratio
from gridtrace.functions.ordered import (
    BUCKET, block_columns, join_per_key, with_preceding_values, with_running_count,
)
from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.operators.gold import GOLD_CTES_SQL

HISTORY_LENGTH = 8


def ordered_directions(silver_turns_bucketed: DataFrame) -> DataFrame:
    """Per run, the non-NULL directions in turn order, as one array.

    Each (run, turn block) is sorted on its own task first; the final
    concatenation only orders per-block arrays, so no task sorts a whole
    long run.
    """
    blocks = (silver_turns_bucketed.where(F.col("direction").isNotNull())
              .groupBy("run_id", BUCKET)
              .agg(F.sort_array(F.collect_list(F.struct("tour", "direction"))).alias("_moves")))
    per_run = blocks.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col(BUCKET), F.col("_moves")))).alias("_blocks"))
    return per_run.select(
        "run_id",
        F.transform(F.flatten(F.transform("_blocks", lambda b: b["_moves"])),
                    lambda m: m["direction"]).alias("moves"))


def run_summary_from_turns(silver_turns_bucketed: DataFrame) -> DataFrame:
    """Each run's summary rebuilt from its turns (half-even mean latency)."""
    counts = silver_turns_bucketed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_if(F.col("or_ramasse")).alias("ors_ramasses"),
        F.count_if(F.col("direction").isNull()).alias("invalides"),
        F.bround(F.avg("latence_ms"), 0).cast("long").alias("latence_moyenne_ms"),
    )
    moves = ordered_directions(silver_turns_bucketed)
    return (counts.join(moves, "run_id", "left")
                  .select("run_id", "turns",
                          F.coalesce(F.col("moves"), F.array().cast("array<string>")).alias("moves"),
                          "ors_ramasses", "invalides", "latence_moyenne_ms"))


def run_turn_consistency(silver_runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Logged run totals against totals rebuilt from turns, over both sides."""
    runs = silver_runs.select("run_id", F.col("turns").alias("_lt"), F.col("ors_ramasses").alias("_lo"),
                              F.col("invalides").alias("_li"), F.lit(True).alias("a_run"))
    rebuilt = summary.select("run_id", F.col("turns").alias("_rt"), F.col("ors_ramasses").alias("_ro"),
                             F.col("invalides").alias("_ri"), F.lit(True).alias("a_tours"))
    joined = runs.join(rebuilt, "run_id", "full_outer")
    d_turns = (F.col("_lt").cast("long") - F.col("_rt")).alias("diff_turns")
    d_ors = (F.col("_lo").cast("long") - F.col("_ro")).alias("diff_ors")
    d_inv = (F.col("_li").cast("long") - F.col("_ri")).alias("diff_invalides")
    out = joined.select(
        "run_id",
        F.coalesce(F.col("a_run"), F.lit(False)).alias("a_run"),
        F.coalesce(F.col("a_tours"), F.lit(False)).alias("a_tours"),
        d_turns, d_ors, d_inv)
    coherent = (F.col("a_run") & F.col("a_tours") & (F.col("diff_turns") == 0)
                & (F.col("diff_ors") == 0) & (F.col("diff_invalides") == 0))
    return out.withColumn("coherent", F.coalesce(coherent, F.lit(False)))


def success_check(silver_runs: DataFrame, silver_turns: DataFrame) -> DataFrame:
    """Success recomputed from turns for the run's objective, and disagreements."""
    per_run = silver_turns.groupBy("run_id").agg(
        F.max(F.col("or_ramasse")).alias("_any_gold"),
        F.max(F.col("or_ramasse") & (F.col("ors_restants") == 0)).alias("_all_gold"))
    joined = silver_runs.select("run_id", "objectif", "success").join(per_run, "run_id", "left")
    calc = (F.when(F.col("objectif") == "premier", F.coalesce(F.col("_any_gold"), F.lit(False)))
             .when(F.col("objectif") == "tout", F.coalesce(F.col("_all_gold"), F.lit(False)))
             .otherwise(F.lit(False)))
    return joined.select(
        "run_id", "objectif", "success", calc.alias("succes_calc"),
        (~F.col("success").eqNullSafe(calc)).alias("ecart"))


def turn_budget_check(silver_runs: DataFrame, silver_turns: DataFrame) -> DataFrame:
    """Runs whose turn log exceeds the budget or has gaps in turn numbers."""
    per_run = silver_turns.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_tours"), F.min("tour").alias("min_tour"),
        F.max("tour").alias("max_tour"))
    joined = silver_runs.select("run_id", "max_turns").join(per_run, "run_id", "inner")
    over = (F.col("n_tours") > F.col("max_turns")) | (F.col("max_tour") > F.col("max_turns"))
    gaps = ((F.col("max_tour") - F.col("min_tour") + 1) != F.col("n_tours")) | (F.col("min_tour") != 1)
    return (joined.withColumn("depassement", over).withColumn("trous", gaps)
                  .where(F.col("depassement") | F.col("trous"))
                  .select("run_id", "max_turns", "n_tours", "min_tour", "max_tour",
                          "depassement", "trous"))


def turn_status_label(silver_runs: DataFrame, silver_turns_bucketed: DataFrame,
                      blocks: DataFrame | None = None) -> DataFrame:
    """Live status label of each turn: invalid, blocked, moving, gold k, all gold."""
    counted = with_running_count(silver_turns_bucketed, "run_id", "tour", F.col("or_ramasse"),
                                 "ors_cumules")
    joined = join_per_key(counted, silver_runs.select("run_id", "objectif"), "run_id", blocks)
    k = F.col("ors_cumules").cast("string")
    tout = F.col("objectif") == "tout"
    statut = (F.when(F.col("direction").isNull(), F.lit("décision invalide"))
               .when(F.col("or_ramasse") & tout & (F.col("ors_restants") > 0),
                     F.concat(F.lit("or "), k, F.lit(" ✓ (reste "),
                              F.col("ors_restants").cast("string"), F.lit(")")))
               .when(F.col("or_ramasse") & tout, F.concat(F.lit("TOUT L'OR 💰 ("), k, F.lit(")")))
               .when(F.col("or_ramasse"), F.lit("OR RAMASSÉ 💰"))
               .when(F.col("bouge"), F.lit("en cours"))
               .otherwise(F.lit("bloqué")))
    return joined.select("run_id", "tour", "ors_cumules", statut.alias("statut"))


def with_move_history(silver_turns_bucketed: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Add ``historique``: the last ``length`` valid moves played before each turn in its run."""
    return with_preceding_values(silver_turns_bucketed, "run_id", "tour", "direction", length, "historique")


def move_history(silver_turns_bucketed: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """For every turn, the last ``length`` valid moves played before it in its run.

    Invalid turns add nothing but still take a turn.
    """
    base = silver_turns_bucketed.select("run_id", "tour", "direction", *block_columns(silver_turns_bucketed))
    return with_move_history(base, length).select("run_id", "tour", "historique")


def brain_comparison(silver_runs: DataFrame) -> DataFrame:
    """Success rate, mean turns and mean decision latency per brain."""
    return silver_runs.groupBy("cerveau").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg(as_int01(F.col("success"))).alias("taux_reussite"),
        F.avg("turns").alias("tours_moyens"),
        F.avg("latence_moyenne_ms").alias("latence_moyenne_ms"))


def invalid_decision_rate(silver_runs: DataFrame, silver_turns: DataFrame) -> DataFrame:
    """Share of invalid decisions per (typologie, variante) of the run.

    Turns are pre-aggregated per run before meeting the run table, so the join
    sees one row per run whatever the length of a run.
    """
    per_run = silver_turns.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("direction").isNull()).alias("_inv"))
    joined = per_run.join(silver_runs.select("run_id", "typologie", "variante"), "run_id", "inner")
    agg = joined.groupBy("typologie", "variante").agg(
        F.sum("_n").alias("n_tours"), F.sum("_inv").alias("_inv"))
    return agg.select("typologie", "variante", "n_tours",
                      ratio(F.col("_inv"), F.col("n_tours")).alias("taux_invalide"))


def latency_quantiles_approx(silver_runs: DataFrame, silver_turns: DataFrame,
                             accuracy: int = 10000, blocks: DataFrame | None = None) -> DataFrame:
    """Approximate p50/p95/p99 of decision latency per variant.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error about 1/accuracy of the group size, far inside a 1 % bound;
    the count is exact.
    """
    joined = join_per_key(silver_turns, silver_runs.select("run_id", "variante"), "run_id", blocks)
    agg = joined.groupBy("variante").agg(
        F.count(F.lit(1)).alias("n_tours"),
        F.percentile_approx("latence_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return agg.select("variante", "n_tours",
                      F.col("_q")[0].cast("long").alias("p50_ms"),
                      F.col("_q")[1].cast("long").alias("p95_ms"),
                      F.col("_q")[2].cast("long").alias("p99_ms"))


def size_class_efficiency(run_kpis: DataFrame, registry: DataFrame) -> DataFrame:
    """Quality, path efficiency and cost per model size class."""
    classes = broadcast_if_small(registry.select("modele", "classe_taille"))
    joined = run_kpis.join(classes, "modele", "left")
    return joined.groupBy("classe_taille").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg(as_int01(F.col("success"))).alias("taux_reussite"),
        F.avg("taux_or_ramasse").alias("taux_or_ramasse"),
        F.avg("surcout_trajectoire").alias("surcout_trajectoire"),
        F.avg("latence_moyenne_ms").alias("latence_moyenne_ms"),
        F.avg("coups_bloques").alias("coups_bloques"))


def orphan_turn_runs(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Runs with turns but no run row, with their turn counts.

    Turns are first reduced per (run, turn) and then per run, so the anti
    join only sees one row per run id.
    """
    per_turn = turns.where(F.col("run_id").isNotNull()).groupBy("run_id", "tour").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_run = per_turn.groupBy("run_id").agg(
        F.count("tour").alias("n_turns"), F.sum("_rows").alias("n_rows"),
        F.min("tour").alias("first_tour"), F.max("tour").alias("last_tour"))
    known = runs.where(F.col("run_id").isNotNull()).select("run_id").distinct()
    return per_run.join(known, "run_id", "left_anti").select(
        "run_id", "n_turns", "n_rows", "first_tour", "last_tour")


# Benchmark plan defaults: seeds per random map and the local model name.
MATRIX_SEEDS = 8
MATRIX_LOCAL_MODEL = "vela-pro"


class UnknownTypologyError(ValueError):
    """A benchmark plan names scenario types outside the accepted list."""


def reject_unknown_typologies(spark: SparkSession, typologies: DataFrame) -> None:
    """Raise when a plan names a typology outside the accepted list."""
    accepted = spark.createDataFrame([(t,) for t in TYPOLOGIES], "typologie string")
    unknown = (typologies.select("typologie").distinct()
               .join(F.broadcast(accepted), "typologie", "left_anti")
               .where(F.col("typologie").isNotNull()))
    names = sorted(r["typologie"] for r in unknown.collect())
    if names:
        raise UnknownTypologyError(f"unknown typologie(s) in the plan: {', '.join(names)}")


def run_matrix(spark: SparkSession, runs: DataFrame, n_seeds: int = MATRIX_SEEDS,
               local_model: str = MATRIX_LOCAL_MODEL) -> DataFrame:
    """Expand a benchmark plan (typologies x brains x radii x seeds) with labels.

    The plan's axes are the distinct values found in the run log; radii apply
    to 'llm_local' only and seeds to 'aleatoire' only.  Axes are reduced to
    arrays of distinct values (partial aggregation) and expanded by explode.
    """
    typologies = runs.select("typologie").where(F.col("typologie").isNotNull()).distinct()
    reject_unknown_typologies(spark, typologies)
    # One row holding each axis as a sorted array of its distinct values; the
    # typology axis is bounded by the accepted list checked above.
    axes = runs.agg(
        F.sort_array(F.collect_set("typologie")).alias("_typologies"),
        F.sort_array(F.collect_set("cerveau")).alias("_brains"),
        F.sort_array(F.collect_set(F.when(F.col("cerveau") == "llm_local", F.col("rayon_vision"))))
         .alias("_radii"))
    plan = axes.select(F.explode("_typologies").alias("typologie"), "_brains", "_radii")
    plan = plan.select("typologie", F.explode("_brains").alias("cerveau"), "_radii")
    # Without a logged radius, llm_local has no configuration at all.
    radius = F.explode(F.when(F.col("cerveau") == "llm_local", F.col("_radii").cast("array<int>"))
                        .otherwise(F.array(F.lit(None).cast("int"))))
    plan = plan.select("typologie", "cerveau", radius.alias("rayon_vision"))
    seed = F.explode(F.when(F.col("typologie") == "aleatoire",
                            F.sequence(F.lit(0), F.lit(n_seeds - 1)))
                      .otherwise(F.array(F.lit(None).cast("int"))))
    plan = plan.select("typologie", "cerveau", "rayon_vision", seed.alias("seed"))
    label = F.concat(
        F.col("cerveau"),
        F.when(F.col("rayon_vision").isNotNull() & (F.col("rayon_vision") != 0),
               F.concat(F.lit("/r"), F.col("rayon_vision").cast("string"))).otherwise(F.lit("")),
        F.lit(" · "), F.col("typologie"),
        F.when(F.col("seed").isNotNull(), F.concat(F.lit(" · seed="), F.col("seed").cast("string")))
         .otherwise(F.lit("")))
    return plan.select(
        "typologie", "cerveau", "rayon_vision", F.col("seed").cast("int").alias("seed"),
        F.when(F.col("cerveau") == "llm_local", F.lit(local_model)).otherwise(F.lit(None))
         .cast("string").alias("modele"),
        label.alias("etiquette"))


# Reference SQL (DuckDB dialect) over the bronze tables and the model registry.
RUN_SUMMARY_BODY_SQL = """
SELECT run_id, count(*) AS turns,
       coalesce(list(direction ORDER BY tour) FILTER (WHERE direction IS NOT NULL), []) AS moves,
       count(*) FILTER (WHERE or_ramasse) AS ors_ramasses,
       count(*) FILTER (WHERE direction IS NULL) AS invalides,
       round_even(avg(latence_ms), 0)::BIGINT AS latence_moyenne_ms
FROM silver_turns GROUP BY run_id
"""
RUN_SUMMARY_FROM_TURNS_SQL = f"WITH {GOLD_CTES_SQL} {RUN_SUMMARY_BODY_SQL}"

RUN_TURN_CONSISTENCY_SQL = f"""WITH {GOLD_CTES_SQL}, summary AS ({RUN_SUMMARY_BODY_SQL})
SELECT coalesce(r.run_id, s.run_id) AS run_id, r.run_id IS NOT NULL AS a_run,
       s.run_id IS NOT NULL AS a_tours, r.turns - s.turns AS diff_turns,
       r.ors_ramasses - s.ors_ramasses AS diff_ors, r.invalides - s.invalides AS diff_invalides,
       coalesce(r.run_id IS NOT NULL AND s.run_id IS NOT NULL AND r.turns = s.turns
                AND r.ors_ramasses = s.ors_ramasses AND r.invalides = s.invalides, false) AS coherent
FROM silver_runs r FULL OUTER JOIN summary s ON r.run_id = s.run_id
"""

SUCCESS_CHECK_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT run_id, objectif, success, succes_calc, success IS DISTINCT FROM succes_calc AS ecart FROM (
  SELECT r.run_id, r.objectif, r.success,
         CASE WHEN r.objectif = 'premier' THEN coalesce(t.any_gold, false)
              WHEN r.objectif = 'tout' THEN coalesce(t.all_gold, false) ELSE false END AS succes_calc
  FROM silver_runs r LEFT JOIN (
    SELECT run_id, bool_or(or_ramasse) AS any_gold, bool_or(or_ramasse AND ors_restants = 0) AS all_gold
    FROM silver_turns GROUP BY run_id) t ON r.run_id = t.run_id) x
"""

TURN_BUDGET_CHECK_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT run_id, max_turns, n_tours, min_tour, max_tour, depassement, trous FROM (
  SELECT r.run_id, r.max_turns, t.n_tours, t.min_tour, t.max_tour,
         (t.n_tours > r.max_turns OR t.max_tour > r.max_turns) AS depassement,
         (t.max_tour - t.min_tour + 1 <> t.n_tours OR t.min_tour <> 1) AS trous
  FROM silver_runs r JOIN (
    SELECT run_id, count(*) AS n_tours, min(tour) AS min_tour, max(tour) AS max_tour
    FROM silver_turns GROUP BY run_id) t ON r.run_id = t.run_id) x
WHERE depassement OR trous
"""

TURN_STATUS_LABEL_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT run_id, tour, ors_cumules,
       CASE WHEN direction IS NULL THEN 'décision invalide'
            WHEN or_ramasse AND objectif = 'tout' AND ors_restants > 0
              THEN 'or ' || ors_cumules || ' ✓ (reste ' || ors_restants || ')'
            WHEN or_ramasse AND objectif = 'tout' THEN 'TOUT L''OR 💰 (' || ors_cumules || ')'
            WHEN or_ramasse THEN 'OR RAMASSÉ 💰'
            WHEN bouge THEN 'en cours' ELSE 'bloqué' END AS statut
FROM (
  SELECT t.*, r.objectif,
         sum(CASE WHEN t.or_ramasse THEN 1 ELSE 0 END) OVER (PARTITION BY t.run_id ORDER BY t.tour
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ors_cumules
  FROM silver_turns t JOIN silver_runs r ON r.run_id = t.run_id) x
"""

MOVE_HISTORY_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT run_id, tour, list_slice(h, greatest(len(h) - 7, 1), len(h)) AS historique FROM (
  SELECT run_id, tour,
         coalesce(list_filter(list(direction) OVER (PARTITION BY run_id ORDER BY tour
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lambda x: x IS NOT NULL), []) AS h
  FROM silver_turns) x
"""

BRAIN_COMPARISON_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT cerveau, count(*) AS n_runs, avg(success::INT) AS taux_reussite, avg(turns) AS tours_moyens,
       avg(latence_moyenne_ms) AS latence_moyenne_ms
FROM silver_runs GROUP BY cerveau
"""

INVALID_DECISION_RATE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT r.typologie, r.variante, count(*) AS n_tours,
       (count(*) FILTER (WHERE t.direction IS NULL))::DOUBLE / count(*) AS taux_invalide
FROM silver_turns t JOIN silver_runs r ON r.run_id = t.run_id GROUP BY r.typologie, r.variante
"""

SIZE_CLASS_EFFICIENCY_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT m.classe_taille, count(*) AS n_runs, avg(k.success::INT) AS taux_reussite,
       avg(k.taux_or_ramasse) AS taux_or_ramasse, avg(k.surcout_trajectoire) AS surcout_trajectoire,
       avg(k.latence_moyenne_ms) AS latence_moyenne_ms, avg(k.coups_bloques) AS coups_bloques
FROM run_kpis k LEFT JOIN model_registry m ON k.modele = m.modele GROUP BY m.classe_taille
"""

ORPHAN_TURN_RUNS_SQL = """
SELECT run_id, count(DISTINCT tour) AS n_turns, count(*) AS n_rows, min(tour) AS first_tour,
       max(tour) AS last_tour
FROM game_turns
WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM game_runs WHERE run_id IS NOT NULL)
GROUP BY run_id
"""
