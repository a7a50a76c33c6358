"""The corpus operators applied to whole tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents``, ``conversations``, ``embeddings`` and ``labels`` as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.llm import jaccard_join, language, mixing, packing, passages, quality, substring_dedup, toxicity, vector_search


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of the line-first rules for every document."""
    judged = quality.apply_quality_rules(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost_share")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix by source weights takes."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed token sequences."""
    docs = _table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, n_pieces=docs.count())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every vector whose id is divisible by 50."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _fold(n: int) -> Column:
    """A document's fold among ``n``, from its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is held out from training."""
    found = language.identify_languages(_table(spark, data_dir, "documents"), may_learn=_fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; fold 0 of 5 is held out from training."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                                     may_learn=_fold(5) != 0)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component among documents that share 80 % of their 5-word shingles."""
    found = jaccard_join.jaccard_components(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat a passage of a smaller document."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that a smaller document has."""
    cut = substring_dedup.remove_repeated_substrings(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
