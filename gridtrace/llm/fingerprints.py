"""Document fingerprints by consistent weighted sampling.

A text is a set of terms with weights: the windows of up to five words that end
at each word, weighted by how often they occur.  For each sample every term
draws two gamma values and one uniform value from its hash, and the term with
the smallest resulting value is kept together with its weight step.  Two texts
keep the same sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

A fingerprint is a text of four hex digits per sample, so texts are compared by
counting equal groups (:func:`likeness`).

Defined results: NULL, empty and blank texts have no terms and share one
fixed fingerprint; equal texts have equal fingerprints; letters A-Z count as
a-z; all other columns pass unchanged, and a column that already has the name of
a result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridtrace.llm.bytetext import mix, text_blocks, word_hashes

SAMPLES = 64
WINDOW_WORDS = 5
SLICE_BYTES = 1 << 19  # text of all columns worked on together
SLICE_ROWS = 1 << 12
TERMS = 512  # terms whose samples are in memory together
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOG_RANGE = np.float32(32 * np.log(2))  # of two 16-bit uniform values multiplied


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int = WINDOW_WORDS) -> np.ndarray:
    """One hash per word: of the up to ``size`` words of its document that end there."""
    place = np.arange(len(words)) - np.repeat(counts[:-1], np.diff(counts))
    total = np.zeros(len(words), np.uint64)
    for back in range(min(size, int(place.max(initial=-1)) + 1) - 1, -1, -1):
        word = words[np.maximum(np.arange(len(words)) - back, 0)]
        total = np.where(place >= back, mix(total * _ODD + word), total)
    return total


def weighted_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of all rows, each as row number (16 bits) and hash (48 bits), and how often they occur."""
    block = next(text_blocks(column, 1 << 62))
    words, counts = word_hashes(block)
    row = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(counts))
    return np.unique((row << np.uint64(48)) | (window_hashes(words, counts) >> np.uint64(16)), return_counts=True)


def draw(terms: np.ndarray, weights: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Per term and sample: the value that the smallest wins by (high half) and the term's mark (low half)."""
    bits = mix(terms[:, None] ^ seeds)
    quarters = bits.view(np.uint16).reshape(*bits.shape, 4)
    half = [quarters[..., i].astype(np.float32) + np.float32(0.5) for i in range(4)]
    shape = _LOG_RANGE - np.log(half[0] * half[1])
    scale = _LOG_RANGE - np.log(half[2] * half[3])
    shift = ((bits * _ODD) >> np.uint64(40)).view(np.int64).astype(np.float32) * np.float32(2.0 ** -24)
    step = np.floor(np.log(weights.astype(np.float32))[:, None] / shape + shift)
    value = np.log(scale) - shape * (step - shift + np.float32(1))
    # Values above zero keep their order when their bits are read as whole numbers.
    order = np.maximum(value + np.float32(512), np.float32(0)).view(np.uint32).astype(np.uint64)
    mark = (terms[:, None] + step.astype(np.int64).astype(np.uint64) * _ODD) & np.uint64(0xFFFFFFFF)
    return (order << np.uint64(32)) | mark


def sample_texts(columns: Sequence[pa.Array], samples: int = SAMPLES) -> np.ndarray:
    """The samples (16 bits each) of every text, by column and row; texts of one row share their terms' draws."""
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64) * _ODD)
    found = np.full((len(columns), len(columns[0]), samples), np.iinfo(np.uint64).max, np.uint64)
    parts = [weighted_terms(column) for column in columns]
    terms, weights = (np.concatenate(x) for x in zip(*parts))
    owner = np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts])
    order = np.lexsort((weights, terms))
    terms, weights, owner = terms[order], weights[order], owner[order]
    new = np.r_[True, (terms[1:] != terms[:-1]) | (weights[1:] != weights[:-1])][:len(terms)]
    held = np.zeros((len(columns), int(new.sum())), bool)
    held[owner, np.cumsum(new) - 1] = True
    terms, weights = terms[new], weights[new]
    rows = (terms >> np.uint64(48)).astype(np.int64)
    hashes = terms & np.uint64((1 << 48) - 1)
    for at in range(0, len(terms), TERMS):
        part = slice(at, at + TERMS)
        drawn = draw(hashes[part], weights[part], seeds)
        for column, has in enumerate(held[:, part]):
            row = rows[part][has]
            if len(row):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                least = np.minimum.reduceat(drawn[has], first, axis=0)
                found[column, row[first]] = np.minimum(found[column, row[first]], least)
    return (mix(found & np.uint64(0xFFFFFFFF)) >> np.uint64(48)).astype(">u2")


def _slices(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach the slice size; a longer row stands alone."""
    sizes = sum(pc.binary_length(batch[c]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                for c in columns)
    ends, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = min(max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right"))), at + SLICE_ROWS)
        yield batch.slice(at, end - at)
        at = end


def fingerprint_batches(batches: Iterator[pa.RecordBatch], columns: dict[str, str],
                        samples: int = SAMPLES) -> Iterator[pa.RecordBatch]:
    """Arrow batches with text columns replaced by fingerprints, which stand last under their new names."""
    for batch in batches:
        rest = [name for name in batch.schema.names if name not in {*columns, *columns.values()}]
        for part in _slices(batch, list(columns)):
            found = sample_texts([part[c] for c in columns], samples)
            marks = [pa.array([row.tobytes().hex() for row in column], pa.string()) for column in found]
            yield pa.RecordBatch.from_arrays([part[name] for name in rest] + marks, names=[*rest, *columns.values()])


def with_fingerprints(texts: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to the name of its fingerprint."""
    rest = [f for f in texts.schema.fields if f.name not in {*columns, *columns.values()}]
    schema = StructType(rest + [StructField(name, StringType()) for name in columns.values()])
    return texts.select(*[f.name for f in rest], *columns).mapInArrow(
        lambda batches: fingerprint_batches(batches, columns, samples), schema)


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples of two fingerprints, an estimate of the texts' generalised Jaccard similarity."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(samples - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substring(one, i * 4 + 1, F.lit(4)) == F.substring(other, i * 4 + 1, F.lit(4)), 1).otherwise(0))
    return same / F.lit(float(samples))
