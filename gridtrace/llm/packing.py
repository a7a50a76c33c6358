"""Sum-of-squares packing of documents into token sequences.

Texts become token ids; a document longer than a sequence is cut into full
pieces and a remainder.  Each piece goes where the sum of squared counts of
open sequences per residual gap becomes smallest, longest pieces first.  That
keeps gaps of every length at hand, so few sequences stay partly empty.

Only lengths decide, so placing a piece touches one array of counts.  Pieces
are spread by hash over groups of bounded size and each group is packed by
one task: a hot source or document does not matter, and a group leaves only a
few sequences open.

Defined results: a NULL text packs like an empty one (its end token alone);
repeated rows are packed each; extra columns pass through ``cut_documents``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace.session import ensure_checkpoint_dir

CAPACITY = 1024
END_TOKEN = 2
GROUP_PIECES = 131_072
# How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoder(folder: str):
    """A text -> ids function, equal to the ``byte_bpe_50k.json`` tokenizer.

    The rank file of the same vocabulary encodes about five times faster; a
    text that spells out the special token goes through the JSON tokenizer.
    """
    import tiktoken
    from tokenizers import Tokenizer

    full = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))  # seldom needed
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: full().encode(text, add_special_tokens=False).ids if SPECIAL in text else fast.encode_ordinary(text)


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Piece lengths of an ``n``-token document: the remainder first, then full pieces."""
    rest = n % capacity
    return [rest] * (rest > 0) + [capacity] * (n // capacity)


def cut_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit ids)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = ([], [], [], [], [])
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.array([*encode(text or ""), end_token], dtype="<u4")
                    start = 0
                    for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                        for column, value in zip(rows, (doc_id, piece, start, length, ids[start:start + length].tobytes())):
                            column.append(value)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(rows, (part["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place_all(lengths: np.ndarray, capacity: int = CAPACITY, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """:func:`place`, then the pieces of sequences that stayed partly empty once more, while that saves sequences."""
    sequence, offset = place(lengths, capacity)
    settled = 0
    open_pieces = np.arange(len(lengths))
    for _ in range(rounds):
        fill = np.bincount(sequence[open_pieces] - settled, weights=lengths[open_pieces])
        full = fill == capacity
        # Full sequences take the first numbers; the others are numbered after them.
        number = np.where(full, np.cumsum(full) - 1, full.sum() + np.cumsum(~full) - 1)
        sequence[open_pieces] = number[sequence[open_pieces] - settled] + settled
        settled += int(full.sum())
        open_pieces = open_pieces[sequence[open_pieces] >= settled]
        again, again_offset = place(lengths[open_pieces], capacity)
        if not len(open_pieces) or again.max() + 1 >= (~full).sum():
            break
        sequence[open_pieces], offset[open_pieces] = again + settled, again_offset
    return sequence, offset


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    ``counts[g]`` is the number of open sequences with gap ``g``.  Putting a
    piece of length ``s`` into gap ``g`` changes the sum of squares by
    ``2 * (counts[g - s] - counts[g]) + 2``; full sequences are not counted.
    A sequence is opened only for a piece that fits nowhere.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        s = int(lengths[i])
        gaps = counts[s:capacity]
        change = 2 * (counts[:capacity - s] - gaps) + 2
        if s < capacity:
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = np.iinfo(np.int64).max
        best = int(change.argmin()) if s < capacity else 0
        if s < capacity and gaps[best]:
            gap = s + best
            counts[gap] -= 1
            sequence[i] = waiting[gap].pop()
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > s:
            counts[gap - s] += 1
            waiting[gap - s].append(int(sequence[i]))
    return sequence, offset


def pack(pieces: DataFrame, n_pieces: int, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; ``n_pieces`` (about right is enough) sets the number of groups."""
    groups = max(1, -(-n_pieces // group_pieces))
    schema = T.StructType([*pieces.schema.fields, T.StructField("_group", T.IntegerType()),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place_all(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + (int(rows["_group"].iloc[0]) << 40), offset=offset)

    spread = F.pmod(F.xxhash64("doc_id", "piece", F.spark_partition_id()), F.lit(groups)).cast("int")
    return pieces.withColumn("_group", spread).groupBy("_group").applyInPandas(packed, schema).drop("_group")


def pack_with_ids(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """:func:`pack` for pieces that carry their ids, which may be far larger than their lengths.

    The pieces are numbered and stored once.  Only lengths visit the packing
    tasks, so their memory does not depend on the ids; places are joined back by number.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    stored = pieces.withColumn("_number", F.monotonically_increasing_id()).checkpoint()
    placed = pack(stored.select("doc_id", "piece", "length", "_number"), stored.count(), capacity)
    return stored.join(placed.select("_number", "sequence_id", "offset"), "_number").drop("_number")
