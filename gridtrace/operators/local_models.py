"""Comparison of local-model runs straight from bronze.

R is every bronze run row of the local brain, as landed: copies and
re-logged rows all count, like the exploratory analysis these datasets
come from.  Batch games have no iteration; iterative games belong to the
challenge with memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.columns import LOCAL_BRAIN, as_int01, position_text, ratio
from gridtrace.functions.ordered import BUCKET, block_columns, join_per_key, with_bucket, with_preceding, with_running_count
from gridtrace.operators.silver import SILVER_CTES_SQL

REFERENCE_COLUMNS = [
    "run_id", "modele", "typologie", "iteration", "memoire", "success", "ors_ramasses",
    "n_or_initial", "turns", "invalides", "latence_moyenne_ms",
]
KEY_TURN_LIMIT = 8
RANKING_DECIMALS = 3


def local_runs(runs: DataFrame) -> DataFrame:
    """R: bronze run rows of the local brain, as landed."""
    return runs.where(F.col("cerveau") == LOCAL_BRAIN)


def _lot() -> Column:
    return F.when(F.col("iteration").isNull(), F.lit("batch")).otherwise(F.lit("iteratif"))


def local_run_listing(runs: DataFrame) -> DataFrame:
    """Every row of R with the listing columns and its lot (batch or iterative)."""
    return local_runs(runs).select(*REFERENCE_COLUMNS, _lot().alias("lot"))


def reference_run_set(runs: DataFrame) -> DataFrame:
    """Batch rows of R when R has any, else all of R, with their lot.

    The "has any batch row" switch is an EXISTS subquery: Spark evaluates it
    once as a scalar, with no join and no data sent to the driver.
    """
    r = local_runs(runs)
    has_batch = r.where(F.col("iteration").isNull()).exists()
    return (r.where(F.col("iteration").isNull() | ~has_batch)
             .select(*REFERENCE_COLUMNS, _lot().alias("lot")))


def gold_progress_by_turn(reference: DataFrame, turns: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Mean cumulative gold and mean gold distance by (modele, tour).

    Every bronze turn row pairs with every reference row of its run.  Turns are
    first reduced per (run, tour) to sums and counts, so the join carries one
    row per logged turn number and the result stays an exact mean of pairs.

    Few turns are logged twice, so reducing them where they are read would only
    fill memory.  They are dealt by run and turn block first; with ``blocks`` of
    the long runs the join keeps them there.
    """
    placed = with_bucket(turns.select("run_id", "tour", "ors_restants", "distance_or"), "tour")
    placed = placed.withColumn(BUCKET, F.coalesce(BUCKET, F.lit(0).cast("long")) if blocks is not None else F.lit(0).cast("long"))
    per_turn = placed.repartition("run_id", BUCKET).groupBy("run_id", BUCKET, "tour").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("ors_restants").alias("_sum_left"),
        F.sum("distance_or").alias("_sum_dist"),
        F.count("distance_or").alias("_n_dist"))
    pairs = join_per_key(per_turn, reference.select("run_id", "modele", "n_or_initial"), "run_id", blocks)
    agg = pairs.groupBy("modele", "tour").agg(
        F.sum(F.col("_rows") * F.col("n_or_initial") - F.col("_sum_left")).alias("_sum_gold"),
        F.sum("_rows").alias("n_pairs"),
        F.sum("_sum_dist").alias("_sum_dist"),
        F.sum("_n_dist").alias("_n_dist"))
    return agg.select(
        "modele", "tour",
        ratio(F.col("_sum_gold"), F.col("n_pairs")).alias("or_cumule_moyen"),
        ratio(F.col("_sum_dist"), F.col("_n_dist")).alias("distance_moyenne"),
        "n_pairs")


def model_ranking(runs: DataFrame, reference: DataFrame) -> DataFrame:
    """Local models ranked by gold share (ratio of sums), then by mean turns.

    The global ordering runs after aggregation to one row per model.
    """
    models = local_runs(runs).select("modele").distinct()
    agg = reference.groupBy("modele").agg(
        ratio(F.sum("ors_ramasses"), F.sum("n_or_initial")).alias("taux_or"),
        F.avg(as_int01(F.col("success"))).alias("taux_reussite"),
        F.avg("turns").alias("tours_moyens"),
        F.avg("latence_moyenne_ms").alias("latence_ms"),
        F.avg("invalides").alias("invalides"),
        F.count(F.lit(1)).alias("n_runs"))
    joined = (models.join(agg, models["modele"].eqNullSafe(agg["modele"]), "left")
                    .select(models["modele"], "taux_or", "taux_reussite", "tours_moyens",
                            "latence_ms", "invalides",
                            F.coalesce(F.col("n_runs"), F.lit(0)).alias("n_runs")))
    order = Window.orderBy(F.col("taux_or").desc_nulls_last(), F.col("tours_moyens").asc_nulls_last(),
                           F.col("modele").asc_nulls_last())
    ranked = joined.withColumn("rang", F.row_number().over(order))
    r = RANKING_DECIMALS
    return ranked.select(
        "rang", "modele", F.bround("taux_or", r).alias("taux_or"),
        F.bround("taux_reussite", r).alias("taux_reussite"),
        F.bround("tours_moyens", r).alias("tours_moyens"), F.bround("latence_ms", r).alias("latence_ms"),
        F.bround("invalides", r).alias("invalides"), "n_runs")


def progression_by_iteration(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Mean gold, turns to first gold and blocked moves per iteration of iterative games.

    Per run row: first turn with gold (else the turn budget) and the count of
    bronze turn rows that did not move, invalid turns included (NULL when the
    run logged no turn).  Turns are reduced per run before the join.
    """
    per_run = turns.groupBy("run_id").agg(
        F.min(F.when(F.col("or_ramasse"), F.col("tour"))).alias("_first_gold"),
        F.count_if(~F.col("bouge")).alias("_blocked"))
    iterative = iterative_rows(runs).join(per_run, "run_id", "left")
    first_gold = F.coalesce(F.col("_first_gold"), F.col("max_turns"))
    return iterative.groupBy("typologie", "modele", "memoire", "iteration").agg(
        F.avg("ors_ramasses").alias("ors_ramasses_moyen"),
        F.avg(first_gold).alias("tour_premier_or_moyen"),
        F.avg("_blocked").alias("coups_bloques_moyen"),
        F.count(F.lit(1)).alias("n_runs"))


def iterative_rows(runs: DataFrame) -> DataFrame:
    """Rows of R with an iteration, with the columns the progression needs."""
    return local_runs(runs).where(F.col("iteration").isNotNull()).select(
        "run_id", "modele", "typologie", "iteration", "memoire", "ors_ramasses", "max_turns",
        "horodatage", "turns", "success")


def run_trajectories(silver_turns_bucketed: DataFrame) -> DataFrame:
    """Start cell then the cell after each turn, per run, as (run_id, step) rows.

    The step number is a running count over turn blocks, so a very long run
    is numbered without a single-task window.
    """
    base = silver_turns_bucketed.select("run_id", "tour", "pos_avant_row", "pos_avant_col",
                                        "pos_apres_row", "pos_apres_col",
                                        *block_columns(silver_turns_bucketed))
    numbered = with_running_count(base, "run_id", "tour", F.lit(True), "step")
    after = numbered.select("run_id", F.col("step").cast("int").alias("step"), "tour",
                            F.col("pos_apres_row").alias("row"), F.col("pos_apres_col").alias("col"))
    start = numbered.where(F.col("step") == 1).select(
        "run_id", F.lit(0).alias("step"), "tour",
        F.col("pos_avant_row").alias("row"), F.col("pos_avant_col").alias("col"))
    return start.unionByName(after)


def last_iteration_runs(runs: DataFrame) -> DataFrame:
    """Per (modele, typologie), the R row with the greatest iteration.

    Ties go to the latest horodatage, then the greatest run_id.  ``max`` over a
    struct whose leading fields are the ordering aggregates partially on
    every task, whatever the size of a pair.
    """
    rows = local_runs(runs).where(F.col("iteration").isNotNull())
    best = rows.groupBy("modele", "typologie").agg(F.max(F.struct(
        "iteration", "horodatage", "run_id", "memoire", "ors_ramasses", "turns", "success")).alias("_b"))
    return best.select("modele", "typologie", F.col("_b.run_id").alias("run_id"),
                       F.col("_b.iteration").alias("iteration"), F.col("_b.memoire").alias("memoire"),
                       F.col("_b.ors_ramasses").alias("ors_ramasses"), F.col("_b.turns").alias("turns"),
                       F.col("_b.success").alias("success"))


def key_turns(last_runs: DataFrame, silver_turns_bucketed: DataFrame,
              limit: int = KEY_TURN_LIMIT) -> DataFrame:
    """Key turns of each pair's latest game: stated reason versus real effect."""
    chosen = last_runs.select("run_id", "modele", "typologie", "iteration")
    turns = silver_turns_bucketed.join(chosen.select("run_id"), "run_id", "left_semi")
    framed = with_preceding(turns, "run_id", "tour", ["direction"], k=1, out="_prev")
    prev_dir = F.element_at(F.col("_prev"), -1)["direction"]
    prev_dir = F.when(F.size("_prev") > 0, prev_dir)
    changed = ~F.col("direction").eqNullSafe(prev_dir)
    is_key = ((F.col("tour") == 1) | F.col("or_ramasse") | ~F.col("bouge") | changed) \
        & F.col("raison").isNotNull()
    effet = (F.when(F.col("or_ramasse"), F.lit("OR RAMASSÉ"))
              .when(~F.col("bouge"), F.lit("bloqué")).otherwise(F.lit("avance")))
    keyed = framed.where(is_key).join(chosen, "run_id", "inner").select(
        "modele", "typologie", "iteration", "tour",
        position_text(F.col("pos_avant_row"), F.col("pos_avant_col")).alias("position"),
        "direction", effet.alias("effet"), "raison")
    w = Window.partitionBy("modele", "typologie").orderBy("tour")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit).drop("_n")


def population_summary(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """One-row census of R: runs, batch and iterative rows, paired turns, model list.

    The paired-turn count multiplies per-run row counts of both sides, so no
    pair is materialised; it enters the one-row result as a scalar subquery.
    """
    r = local_runs(runs)
    r_per_run = r.groupBy("run_id").agg(F.count(F.lit(1)).alias("_r"))
    t_per_run = turns.groupBy("run_id").agg(F.count(F.lit(1)).alias("_t"))
    n_turns = (r_per_run.join(t_per_run, "run_id", "inner")
               .agg(F.coalesce(F.sum(F.col("_r") * F.col("_t")), F.lit(0)).cast("long"))
               .scalar())
    return r.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("iteration").isNull()).alias("n_batch"),
        F.count_if(F.col("iteration").isNotNull()).alias("n_iteratif"),
        F.array_join(F.sort_array(F.collect_set("modele")), ", ").alias("modeles"),
    ).select("n_runs", "n_batch", "n_iteratif", n_turns.alias("n_turns"), "modeles")


# Reference SQL (DuckDB dialect) over the bronze tables.
_R_SQL = "SELECT * FROM game_runs WHERE cerveau = 'ollama'"
_REFERENCE_BODY_SQL = f"""
SELECT run_id, modele, typologie, iteration, memoire, success, ors_ramasses, n_or_initial, turns,
       invalides, latence_moyenne_ms, CASE WHEN iteration IS NULL THEN 'batch' ELSE 'iteratif' END AS lot
FROM ({_R_SQL}) r
WHERE iteration IS NULL OR NOT EXISTS (SELECT 1 FROM ({_R_SQL}) r2 WHERE r2.iteration IS NULL)
"""
REFERENCE_RUN_SET_SQL = _REFERENCE_BODY_SQL

LOCAL_RUN_LISTING_SQL = f"""
SELECT run_id, modele, typologie, iteration, memoire, success, ors_ramasses, n_or_initial, turns,
       invalides, latence_moyenne_ms, CASE WHEN iteration IS NULL THEN 'batch' ELSE 'iteratif' END AS lot
FROM ({_R_SQL}) r
"""

GOLD_PROGRESS_BY_TURN_SQL = f"""
WITH ref AS ({_REFERENCE_BODY_SQL})
SELECT ref.modele, t.tour, avg(ref.n_or_initial - t.ors_restants) AS or_cumule_moyen,
       avg(t.distance_or) AS distance_moyenne, count(*) AS n_pairs
FROM game_turns t JOIN ref ON t.run_id = ref.run_id GROUP BY ref.modele, t.tour
"""

MODEL_RANKING_SQL = f"""
WITH ref AS ({_REFERENCE_BODY_SQL}),
models AS (SELECT DISTINCT modele FROM ({_R_SQL}) r),
agg AS (SELECT modele, sum(ors_ramasses)::DOUBLE / nullif(sum(n_or_initial), 0) AS taux_or,
               avg(success::INT) AS taux_reussite, avg(turns) AS tours_moyens,
               avg(latence_moyenne_ms) AS latence_ms, avg(invalides) AS invalides, count(*) AS n_runs
        FROM ref GROUP BY modele)
SELECT row_number() OVER (ORDER BY a.taux_or DESC NULLS LAST, a.tours_moyens ASC NULLS LAST,
                                   m.modele ASC NULLS LAST) AS rang,
       m.modele, round_even(a.taux_or, 3) AS taux_or, round_even(a.taux_reussite, 3) AS taux_reussite,
       round_even(a.tours_moyens, 3) AS tours_moyens, round_even(a.latence_ms, 3) AS latence_ms,
       round_even(a.invalides, 3) AS invalides, coalesce(a.n_runs, 0) AS n_runs
FROM models m LEFT JOIN agg a ON m.modele IS NOT DISTINCT FROM a.modele
"""

PROGRESSION_BY_ITERATION_SQL = f"""
WITH h AS (SELECT * FROM ({_R_SQL}) r WHERE iteration IS NOT NULL),
t AS (SELECT run_id, min(tour) FILTER (WHERE or_ramasse) AS first_gold,
             count(*) FILTER (WHERE NOT bouge) AS blocked
      FROM game_turns GROUP BY run_id)
SELECT h.typologie, h.modele, h.memoire, h.iteration, avg(h.ors_ramasses) AS ors_ramasses_moyen,
       avg(coalesce(t.first_gold, h.max_turns)) AS tour_premier_or_moyen,
       avg(t.blocked) AS coups_bloques_moyen, count(*) AS n_runs
FROM h LEFT JOIN t ON h.run_id = t.run_id
GROUP BY h.typologie, h.modele, h.memoire, h.iteration
"""

_LAST_ITERATION_BODY_SQL = f"""
SELECT modele, typologie, run_id, iteration, memoire, ors_ramasses, turns, success FROM (
  SELECT *, row_number() OVER (PARTITION BY modele, typologie ORDER BY iteration DESC NULLS LAST,
         horodatage DESC NULLS LAST, run_id DESC NULLS LAST, memoire DESC NULLS LAST,
         ors_ramasses DESC NULLS LAST, turns DESC NULLS LAST, success DESC NULLS LAST) AS rn
  FROM ({_R_SQL}) r WHERE iteration IS NOT NULL) x
WHERE rn = 1
"""
LAST_ITERATION_RUNS_SQL = _LAST_ITERATION_BODY_SQL

KEY_TURNS_SQL = f"""
WITH {SILVER_CTES_SQL}, last AS ({_LAST_ITERATION_BODY_SQL}),
t AS (SELECT s.*, lag(direction) OVER (PARTITION BY run_id ORDER BY tour) AS prev_dir
      FROM silver_turns s WHERE run_id IN (SELECT run_id FROM last)),
k AS (SELECT l.modele, l.typologie, l.iteration, t.tour,
             '(' || t.pos_avant_row || ',' || t.pos_avant_col || ')' AS position, t.direction,
             CASE WHEN t.or_ramasse THEN 'OR RAMASSÉ' WHEN NOT t.bouge THEN 'bloqué' ELSE 'avance' END AS effet,
             t.raison
      FROM t JOIN last l ON l.run_id = t.run_id
      WHERE (t.tour = 1 OR t.or_ramasse OR NOT t.bouge OR t.direction IS DISTINCT FROM t.prev_dir)
        AND t.raison IS NOT NULL)
SELECT modele, typologie, iteration, tour, position, direction, effet, raison FROM (
  SELECT *, row_number() OVER (PARTITION BY modele, typologie ORDER BY tour) AS rn FROM k) x
WHERE rn <= 8
"""

POPULATION_SUMMARY_SQL = f"""
WITH r AS ({_R_SQL})
SELECT count(*) AS n_runs, count(*) FILTER (WHERE iteration IS NULL) AS n_batch,
       count(*) FILTER (WHERE iteration IS NOT NULL) AS n_iteratif,
       (SELECT count(*) FROM game_turns t JOIN r r2 ON t.run_id = r2.run_id) AS n_turns,
       array_to_string(list_sort(list_distinct(list(modele) FILTER (WHERE modele IS NOT NULL))), ', ')
         AS modeles
FROM r
"""

RUN_TRAJECTORIES_SQL = f"""
WITH {SILVER_CTES_SQL},
n AS (SELECT run_id, tour, pos_avant_row, pos_avant_col, pos_apres_row, pos_apres_col,
             row_number() OVER (PARTITION BY run_id ORDER BY tour) AS step
      FROM silver_turns)
SELECT run_id, 0 AS step, tour, pos_avant_row AS "row", pos_avant_col AS col FROM n WHERE step = 1
UNION ALL
SELECT run_id, step::INT AS step, tour, pos_apres_row AS "row", pos_apres_col AS col FROM n
"""
