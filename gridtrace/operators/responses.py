"""Raw model responses turned into validated decisions, as table jobs.

A response may hold prose, code fences, several JSON blocks or none.  A block
is a substring from a '{' to the next '}' with no other brace inside; the
decision comes from the last block that parses as a JSON object, even when
that object then fails validation (earlier blocks are never used).  JSON
parsing runs JVM-side (``try_parse_json``), which rejects duplicate keys and
NaN literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.functions.columns import DIRECTIONS

# A flat JSON object: '{', no brace, '}'.
FLAT_BLOCK_PATTERN = r"\{[^{}]*\}"

DECISION_COLUMNS = ["response_id", "run_id", "tour", "direction", "raison", "valide"]


def blocks(text: Column) -> Column:
    """All flat blocks of a text, left to right, without overlap (NULL text -> NULL)."""
    return F.regexp_extract_all(text, F.lit(FLAT_BLOCK_PATTERN), 0)


def last_parsable_block(text: Column) -> Column:
    """The last block that parses as a JSON object, or NULL."""
    parsable = F.filter(blocks(text), lambda b: F.try_parse_json(b).isNotNull())
    return F.try_element_at(parsable, F.lit(-1))


def last_json_block(responses: DataFrame) -> DataFrame:
    """Per response: the last parsable flat JSON block and the number of blocks."""
    return responses.select(
        "response_id", last_parsable_block(F.col("reponse")).alias("bloc"),
        F.coalesce(F.size(blocks(F.col("reponse"))), F.lit(0)).cast("int").alias("n_blocs"))


def decision_from_block(bloc: Column) -> tuple[Column, Column]:
    """(direction, raison) of a block: direction only when exactly one of the four moves."""
    v = F.try_parse_json(bloc)
    d_value = F.try_variant_get(v, "$.direction", "string")
    d_is_text = F.schema_of_variant(F.variant_get(v, "$.direction", "variant")) == F.lit("STRING")
    direction = F.when(d_is_text & d_value.isin(*DIRECTIONS), d_value)
    r_is_text = F.schema_of_variant(F.variant_get(v, "$.raison", "variant")) == F.lit("STRING")
    raison = F.when(direction.isNotNull() & r_is_text, F.try_variant_get(v, "$.raison", "string"))
    return direction.cast("string"), raison.cast("string")


def decision_parse(responses: DataFrame) -> DataFrame:
    """One row per response: validated direction (or NULL), reason, validity."""
    with_block = responses.withColumn("_bloc", last_parsable_block(F.col("reponse")))
    direction, raison = decision_from_block(F.col("_bloc"))
    return with_block.select("response_id", "run_id", "tour", "modele", "received_at",
                             direction.alias("direction"), raison.alias("raison")) \
                     .withColumn("valide", F.col("direction").isNotNull())


def decision_parse_batch(responses: DataFrame) -> DataFrame:
    return decision_parse(responses).select(*DECISION_COLUMNS)


def latest_response_per_turn(decisions: DataFrame) -> DataFrame:
    """The final response of each (run_id, tour) after retries, with its decision.

    Decisions are parsed first, so only short columns travel through the
    aggregation; ``max`` over (received_at, response_id, ...) picks the latest
    response with partial aggregation on every task.
    """
    keyed = decisions.where(F.col("run_id").isNotNull() & F.col("tour").isNotNull())
    agg = keyed.groupBy("run_id", "tour").agg(
        F.max(F.struct("received_at", "response_id", "modele", "direction", "valide")).alias("_l"),
        F.count(F.lit(1)).alias("n_essais"))
    return agg.select("run_id", "tour", F.col("_l.response_id").alias("response_id"),
                      F.col("_l.modele").alias("modele"), "n_essais",
                      F.col("_l.direction").alias("direction"), F.col("_l.valide").alias("valide"))


def response_turn_agreement(latest: DataFrame, silver_turns: DataFrame) -> DataFrame:
    """Per model: matched turns and the share where the parsed and logged directions agree."""
    logged = silver_turns.select("run_id", "tour", F.col("direction").alias("_logged"))
    pairs = latest.join(logged, ["run_id", "tour"], "inner")
    agg = pairs.groupBy("modele").agg(
        F.count(F.lit(1)).alias("n_tours"),
        F.count_if(F.col("direction").eqNullSafe(F.col("_logged"))).alias("n_accord"))
    return agg.withColumn("taux_accord", F.col("n_accord").cast("double") / F.col("n_tours"))


def response_validity_by_model(decisions: DataFrame) -> DataFrame:
    """Per model (NULL is its own group): responses, invalid ones, invalid share."""
    agg = decisions.groupBy("modele").agg(
        F.count(F.lit(1)).alias("n_reponses"), F.count_if(~F.col("valide")).alias("n_invalides"))
    return agg.withColumn("taux_invalide", F.col("n_invalides").cast("double") / F.col("n_reponses"))
