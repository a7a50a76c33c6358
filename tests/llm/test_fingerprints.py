"""Fingerprints against exact generalised Jaccard similarities of texts made up for the test."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridtrace.llm import fingerprints


def prose(seed: int, n: int, vocabulary: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, n)]


def similarity(one: list[str], other: list[str]) -> float:
    terms = [Counter(tuple(w[max(0, i - 4):i + 1]) for i in range(len(w))) for w in (one, other)]
    return sum((terms[0] & terms[1]).values()) / sum((terms[0] | terms[1]).values())


def test_equal_samples_estimate_generalised_jaccard():
    for n, vocabulary in [(6, 2), (60, 2), (60, 10_000), (2_000, 3), (2_000, 10_000)]:
        one, other = prose(1, n, vocabulary), prose(1, n, vocabulary)[:n * 3 // 4] + prose(2, n - n * 3 // 4, vocabulary)
        found = fingerprints.sample_texts([pa.array([" ".join(one)]), pa.array([" ".join(other)])], 4096)
        assert abs((found[0] == found[1]).mean() - similarity(one, other)) < 0.04  # five standard errors


def test_samples_pick_terms_evenly():
    found = fingerprints.sample_texts([pa.array([" ".join(map(str, range(300)))])], 4096)[0, 0]
    counts = np.unique(found, return_counts=True)[1]
    assert len(counts) > 290 and 0.7 < counts.var() / counts.mean() < 1.4


def test_odd_texts_and_extra_columns(spark):
    texts = ["same text here", "SAME text here", None, "", " \n\t", "é" * 70_000, " ".join(prose(3, 200_000, 10 ** 9)), "same text here"]
    rows = [(i, t, "clash", i * 1.5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, fingerprint string, extra double").repartition(2)
    found = fingerprints.with_fingerprints(df, {"text": "fingerprint"})
    assert found.columns == ["id", "extra", "fingerprint"]
    by_id = {r["id"]: r["fingerprint"] for r in found.collect()}
    assert by_id[0] == by_id[1] == by_id[7] and by_id[2] == by_id[3] == by_id[4]
    assert len({by_id[i] for i in (0, 2, 5, 6)}) == 4 and {len(f) for f in by_id.values()} == {256}
    assert fingerprints.with_fingerprints(df.limit(0), {"text": "fingerprint"}).count() == 0
    pair = found.where("id = 0").select(F.col("fingerprint").alias("a")).crossJoin(found.where("id in (1, 3)").select("fingerprint"))
    assert sorted(r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("fingerprint"))).collect()) == [0.0, 1.0]
