"""Toxicity scores from gradient-boosted trees over dense features.

Features are rates over a whole text: words of a learned lexicon, the same
words behind digits and symbols, second-person words near them, capitals,
punctuation and mixed-up tokens.  The lexicon and the trees are fitted on a
bounded sample of labelled rows; isotonic regression on a part kept aside
turns tree sums into probabilities.  Scoring reads each text once and moves no rows.

Defined results: a NULL or empty text has all features 0 and gets the score of
a text without any sign; repeated label rows count as toxic when one of them
is; without labelled rows of both classes every score is the toxic share;
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.bytetext import LOWER_CODES, TextBlock, prefix_sums, span_hashes, text_blocks
from gridtrace.session import ensure_checkpoint_dir

SAMPLE_PER_CLASS = 5_000
LEXICON_WORDS = 300
STEM_CHARS = (4, 5, 6, 7)
# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "yours", "tu", "toi", "vous", "votre", "du", "dich", "dir", "dein", "usted", "ustedes", "ti")
# Letters that digits and symbols stand for.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STAND_IN = np.zeros(256, bool)
_STAND_IN[[ord(c) for c in STAND_INS]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in "!?.,;:*#&%"]] = True
_PLAIN_CODES = LOWER_CODES.copy()
_PLAIN_CODES[[ord(c) for c in STAND_INS]] = LOWER_CODES[[ord(c) for c in STAND_INS.values()]]


def hash_words(words: Sequence[str]) -> dict[int, np.ndarray]:
    """Sorted hashes of words by their length in bytes, comparable with those of words in texts."""
    by_length: dict[int, list[int]] = {}
    for codes in (LOWER_CODES[np.frombuffer(w.encode(), np.uint8)] for w in words):
        hashed = span_hashes(prefix_sums(codes), np.array([0]), np.array([len(codes)]))[0]
        by_length.setdefault(len(codes), []).append(hashed)
    return {length: np.sort(np.array(hashes, np.uint64)) for length, hashes in by_length.items()}


def _found(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, known: dict[int, np.ndarray], whole: bool) -> np.ndarray:
    """Which tokens are (``whole``) or begin with a known word."""
    found = np.zeros(len(starts), bool)
    for length, hashes in known.items():
        some = np.flatnonzero(ends - starts == length if whole else ends - starts >= length)
        values = span_hashes(sums, starts[some], starts[some] + length)
        found[some] |= hashes[np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)] == values
    return found


def features(block: TextBlock, lexicon: dict[int, np.ndarray], address: dict[int, np.ndarray]) -> np.ndarray:
    """One row of features per document."""
    data = block.data
    letter = _LETTER[data]
    starts, ends, at = block.spans(letter | _STAND_IN[data])
    sums = prefix_sums(_PLAIN_CODES[data])
    mixed_bytes = np.r_[0, np.cumsum(_STAND_IN[data])]
    letters = np.r_[0, np.cumsum(letter)]
    capitals = np.r_[0, np.cumsum(_CAPITAL[data])]
    mixed = (mixed_bytes[ends] > mixed_bytes[starts]) & (letters[ends] > letters[starts])
    hit = _found(sums, starts, ends, lexicon, whole=False)
    shouted = (capitals[ends] - capitals[starts] == ends - starts) & (ends - starts > 2)
    addressed = np.flatnonzero(_found(sums, starts, ends, address, whole=True))
    hits = np.flatnonzero(hit)
    near = np.zeros(len(starts), bool)
    if len(addressed):
        place = np.searchsorted(addressed, hits)
        gap = np.minimum(np.abs(addressed[np.minimum(place, len(addressed) - 1)] - hits),
                         np.abs(addressed[np.maximum(place - 1, 0)] - hits))
        near[hits[gap <= 5]] = True
    crowd = np.zeros(len(starts), np.int64)
    crowd[hits] = np.searchsorted(hits, hits + 20) - np.arange(len(hits))

    per_doc = lambda flags, edges: np.diff(np.r_[0, np.cumsum(flags)][edges])
    words, chars = np.maximum(np.diff(at), 1), np.maximum(np.diff(block.offsets), 1)
    n_hits = per_doc(hit, at)
    crowds = np.array([crowd[a:b].max(initial=0) for a, b in zip(at[:-1], at[1:])])
    return np.column_stack([
        n_hits / words, np.log1p(n_hits), crowds, per_doc(hit & mixed, at) / words, per_doc(near, at) / words,
        per_doc(shouted, at) / words, per_doc(mixed, at) / words, per_doc(_CAPITAL[data], block.offsets) / chars,
        per_doc(_PUNCTUATION[data], block.offsets) / chars, per_doc(data == ord("!"), block.offsets) / chars])


@dataclass
class Trees:
    """Full binary trees of one depth: a feature and threshold per inner node, a value per leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def sums(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32,
              damping: float = 5.0) -> Trees:
    """Boost trees on the logistic loss with second-order gains over binned features."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    binned = [np.searchsorted(cut, column, "left") for cut, column in zip(cuts, x.T)]
    inner = 2 ** depth - 1
    total, made = np.full(len(y), base), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, (cut, bin_) in enumerate(zip(cuts, binned)):
                cell = (node - first) * (len(cut) + 1) + bin_
                g, h = (np.bincount(cell, v, width * (len(cut) + 1)).reshape(width, -1).cumsum(1) for v in (gradient, weight))
                score = lambda a, b: a ** 2 / (b + damping)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                at = gain[:, :-1].argmax(1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better], feature[first + better], threshold[first + better] = top[better], f, cut[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        value = rate * g / (h + damping)
        total += value[node - inner]
        made.append((feature, threshold, value))
    return Trees(base, *map(np.array, zip(*made)))


def isotonic(sums: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best rising step function through labels, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for s, label in sorted(zip(sums.tolist(), y.tolist())):
        blocks.append([label, 1.0, s])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            label_sum, n, top = blocks.pop()
            blocks[-1] = [blocks[-1][0] + label_sum, blocks[-1][1] + n, top]
    # One imagined label of each class keeps small blocks away from certainty.
    return np.array([b[2] for b in blocks]), np.array([(b[0] + 0.5) / (b[1] + 1) for b in blocks])


def labelled_sample(docs: DataFrame, labels: DataFrame, may_learn: Column, per_class: int) -> DataFrame:
    """``text, toxic, aside``: up to ``per_class`` labelled documents of each class, picked by hash."""
    known = (labels.where(F.col("toxic").isNotNull() & may_learn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                   .withColumn("_pick", F.xxhash64("doc_id")))
    picked = [known.where(F.col("toxic") == c).orderBy("_pick", "doc_id").limit(per_class) for c in (0, 1)]
    picked = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * per_class rows of three numbers
    return docs.select("doc_id", "text").join(picked, "doc_id").select(
        "text", "toxic", (F.pmod("_pick", F.lit(4)) == 0).alias("aside"))


def learn_lexicon(sample: DataFrame, n_words: int = LEXICON_WORDS) -> list[str]:
    """Words and word beginnings that occur in many more toxic than other documents of the sample.

    Insults are inflected and compounded, so beginnings of ``STEM_CHARS``
    letters count besides whole words; one that starts with another is left out.
    """
    token = F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))
    stems = F.flatten(F.transform(token, lambda w: F.array(w, *[F.left(w, F.lit(n)) for n in STEM_CHARS])))
    toxic = F.sum("toxic")
    odds = (toxic + 0.1) / (F.count("*") - toxic + 0.1)
    rows = (sample.select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).where(F.length("stem") >= min(STEM_CHARS))
                  .groupBy("stem").agg(toxic.alias("toxic"), odds.alias("odds"))
                  .where((F.col("toxic") >= 4) & (F.col("odds") > 12)).orderBy(F.desc("odds"), "stem").limit(10 * n_words).collect())
    kept: list[str] = []
    for stem in sorted((row["stem"] for row in rows), key=len):
        if not stem.startswith(tuple(kept)):
            kept.append(stem)
    rank = {row["stem"]: i for i, row in enumerate(rows)}
    return sorted(kept, key=rank.get)[:n_words]


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id, score`` for all documents, fitted on labels where ``may_learn`` (of ``doc_id``) holds."""
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, may_learn, per_class).checkpoint()
    lexicon, address = hash_words(learn_lexicon(sample)), hash_words(SECOND_PERSON)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(features(block, lexicon, address).tolist(), pa.list_(pa.float64())),
                     *(batch[name].slice(block.first, len(block)) for name in ("toxic", "aside"))], ["x", "toxic", "aside"])

    rows = sample.select("text", F.col("toxic").cast("int"), "aside").mapInArrow(
        measure, "x array<double>, toxic int, aside boolean").toPandas().sort_values(["toxic", "x"], key=lambda c: c.map(str))
    y = rows["toxic"].to_numpy(float)
    trees, steps = None, (np.zeros(1), np.array([y.mean() if len(y) else 0.0]))
    if 0 < y.sum() < len(y):
        x, aside = np.stack(rows["x"]), rows["aside"].to_numpy(bool)
        if len(np.unique(y[aside])) < 2 or len(np.unique(y[~aside])) < 2:
            aside = np.ones(len(y), bool)
            trees = fit_trees(x, y)
        else:
            trees = fit_trees(x[~aside], y[~aside])
        steps = isotonic(trees.sums(x[aside]), y[aside])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                sums = trees.sums(features(block, lexicon, address)) if trees else np.zeros(len(block))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)),
                                                  pa.array(np.interp(sums, *steps))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
