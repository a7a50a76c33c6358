"""Landing of nested game results into append-only bronze run and turn rows.

A game result holds the run facts and its turn history as an array of
structs.  Valid games are flattened (``inline`` of the history; positions
[r, c] split into two columns), stamped with the current contract version
and appended to the bronze folders; invalid games go whole to a quarantine
folder with the rules they broke.  Nothing is de-duplicated here: a result
landed twice lands twice, and the silver layer chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.sources.bronze import append_bronze
from gridtrace.sources.schemas import CURRENT_VERSION, RUN_SCHEMA, TURN_SCHEMA

RESULT_RUN_COLUMNS = ["run_id", "horodatage", "cerveau", "typologie", "taille_carte", "n_or_initial",
                      "n_ennemis", "max_turns", "objectif", "resultat"]


def _history_ok(e: F.Column) -> F.Column:
    return (e["tour"].isNotNull() & e["latence_ms"].isNotNull() & e["bouge"].isNotNull()
            & e["or_ramasse"].isNotNull() & e["ors_restants"].isNotNull()
            & (F.coalesce(F.size(e["pos_avant"]), F.lit(0)) == 2)
            & (F.coalesce(F.size(e["pos_apres"]), F.lit(0)) == 2))


def broken_rules(results: DataFrame) -> F.Column:
    """Names of the validity rules a game breaks (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} manquant")) for c in RESULT_RUN_COLUMNS]
    checks.append(F.when(F.col("resultat").isNotNull() & F.col("resultat.historique").isNull(),
                         F.lit("historique manquant")))
    checks.append(F.when(~F.coalesce(F.forall("resultat.historique", _history_ok), F.lit(True)),
                         F.lit("tour de l'historique incomplet")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_results(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid games, quarantined games with their broken rules)."""
    flagged = results.withColumn("_rules", broken_rules(results))
    valid = flagged.where(F.size("_rules") == 0).drop("_rules")
    bad = flagged.where(F.size("_rules") > 0).withColumn("regles", F.array_join("_rules", ", ")).drop("_rules")
    return valid, bad


def run_rows(valid: DataFrame) -> DataFrame:
    """Bronze run rows of valid games (columns the result does not carry are NULL)."""
    values = {
        "schema_version": F.lit(CURRENT_VERSION),
        "success": F.col("resultat.success"), "turns": F.col("resultat.turns"),
        "ors_ramasses": F.col("resultat.ors_ramasses"), "invalides": F.col("resultat.invalides"),
        "duree_ms": F.col("resultat.duree_ms"), "latence_moyenne_ms": F.col("resultat.latence_moyenne_ms"),
    }
    cols = []
    for field in RUN_SCHEMA.fields:
        if field.name in values:
            expr = values[field.name]
        elif field.name in valid.columns:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return valid.select(*cols)


def turn_rows(valid: DataFrame) -> DataFrame:
    """Bronze turn rows: one per history element, positions split, text kept as is."""
    exploded = valid.select("run_id", F.inline("resultat.historique"))
    return exploded.select(
        F.lit(CURRENT_VERSION).cast("int").alias("schema_version"), "run_id", "tour", "direction", "raison",
        "latence_ms", "bouge", "or_ramasse",
        F.col("pos_avant")[0].alias("pos_avant_row"), F.col("pos_avant")[1].alias("pos_avant_col"),
        F.col("pos_apres")[0].alias("pos_apres_row"), F.col("pos_apres")[1].alias("pos_apres_col"),
        "distance_or", "ors_restants",
    ).select(*[F.col(f.name).cast(f.dataType) for f in TURN_SCHEMA.fields])


def land_run_results(results: DataFrame, runs_folder: str, turns_folder: str,
                     quarantine_folder: str) -> DataFrame:
    """Append valid games to bronze, quarantine the rest; return the landed turn rows."""
    valid, bad = split_results(results)
    append_bronze(run_rows(valid), runs_folder)
    append_bronze(turn_rows(valid), turns_folder)
    bad.write.mode("append").parquet(quarantine_folder)
    return turn_rows(valid)

