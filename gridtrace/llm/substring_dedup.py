"""Exact substring de-duplication with merged Burrows-Wheeler transforms.

A byte is removed when a string of ``SPAN`` bytes that covers it also starts in
a document with a smaller id.  The work has four steps:

1.  Every ``SPAN``-byte string holds an anchor: the smallest hash among its
    ``GRAM``-byte strings.  Equal strings have equal anchors, so only text around
    the same anchor can match.  Text stretches with one anchor are segments.
2.  Segments meet by anchor.  One that a smaller document has in full is a copy
    and counts once.  An anchor with a single wording needs nothing more.
3.  Anchors with several wordings go on as shards of segments.  Each shard gets
    a Burrows-Wheeler transform, and the transforms are merged by refining their
    interleaving, one symbol of context per pass.  After ``SPAN`` passes, the
    blocks of equal prefixes are the repeated intervals; no suffix of the merged
    text is sorted again.  An anchor with more wordings than one merge takes is
    split instead: its ``SPAN``-byte strings are dealt by their own hash.
4.  Spans are joined per document and cut.

Everything between the steps travels as packed arrays, one row per hash range.

Defined results: a NULL text is empty; a NULL id is larger than all others, and
rows with equal ids do not remove from each other; repeated rows get the same
answer; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.llm.bytetext import CODES, TextBlock, mix, prefix_sums, span_hashes, text_blocks
from gridtrace.session import ensure_checkpoint_dir

SPAN = 50
GRAM = 20
NO_ID = np.iinfo(np.int64).max
BROADCAST_IDS = 2_000_000
SHARD_SEGMENTS = 256
MERGED_SEGMENTS = 1_024
PACKED = {"ids": np.int64, "tags": np.uint16, "starts": np.uint32, "lengths": np.uint8, "anchors": np.uint32, "wordings": np.uint64}
CROWDED = 128  # added to the length of segments whose anchor has too many wordings for one merge
PACKED_STRINGS = -1  # stands for the anchor in rows that hold packed strings
STRINGS = np.dtype([("hash", np.uint64), ("id", np.int64), ("tag", np.uint16), ("start", np.uint32)])
_LOW = np.uint64((1 << 32) - 1)


def segments(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, length, anchor hash and wording hash of every segment."""
    n = len(block.data)
    if n < SPAN:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(CODES[block.data])
    at = np.arange(n - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    least, size, wanted = (grams & ~_LOW) | at.astype(np.uint64), 1, SPAN - GRAM + 1
    while 2 * size <= wanted:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n - SPAN + 1], least[wanted - size:][:n - SPAN + 1])
    document = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:n - SPAN + 1]
    inside = np.flatnonzero(np.arange(SPAN, n + 1) <= block.offsets[document + 1])
    anchor = (least[inside] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    start, last = inside[first], inside[np.r_[first[1:], len(inside)] - 1] if len(first) else inside
    anchor, length = anchor[first], last - start + SPAN
    return (document[start], start - block.offsets[document[start]], length, grams[anchor],
            mix(span_hashes(sums, start, start + length) + (anchor - start).astype(np.uint64)))


def _rows_by_part(part: np.ndarray, n_parts: int, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row of packed columns for every part that has entries."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(n_parts + 1))
    some = np.flatnonzero(np.diff(edges))
    packed = {name: [values[order[edges[p]:edges[p + 1]]].astype(PACKED[name]).tobytes() for p in some]
              for name, values in columns.items()}
    return pd.DataFrame({"part": some.astype(np.int32), **packed})


def _unpack(rows: pd.DataFrame, *names: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), PACKED[name]) for name in names]


def _schema(*names: str) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in names)])


def _document_part(ids: np.ndarray, n_parts: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(n_parts)).astype(np.int64)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The sorted order of all suffixes of one shard, by doubling ranks."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        rank = np.zeros_like(rank)
        rank[order] = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        step *= 2
        if step >= len(symbols) or rank.max() == len(rank) - 1 or step > 256:
            return order


def merge_transforms(transforms: list[np.ndarray], context: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge Burrows-Wheeler transforms; rows come back as (row of the joined input, block of equal ``context`` symbols).

    Each pass sorts the merged rows stably by their preceding symbol, which
    extends every known prefix by one symbol.  Rows of one transform keep their order.
    """
    symbols = np.concatenate(transforms)
    source = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms])
    # Small types: stable sorts of 8- and 16-bit values take linear time.
    owner = source.astype(np.min_scalar_type(len(transforms)))
    place = np.arange(len(symbols), dtype=np.int32)
    rows, starts = place.copy(), np.zeros(len(symbols), bool)
    for _ in range(context):
        before = symbols[rows]
        order = np.argsort(before, kind="stable")
        owner, before = owner[order], before[order]
        block = np.cumsum(starts, dtype=np.int32)[order]
        starts[1:] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        rows[np.argsort(owner, kind="stable")] = place
    return rows, np.cumsum(starts)


def repeated_starts(texts: list[bytes], ids: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """(text, offset) of every ``span``-byte string that also starts in a text with a smaller id."""
    transforms, places = [], []
    for at in range(0, len(texts), SHARD_SEGMENTS):
        shard = texts[at:at + SHARD_SEGMENTS]
        sizes = np.array([len(t) + 1 for t in shard])
        symbols = np.zeros(sizes.sum(), np.uint8)  # 0 ends a text; UTF-8 never uses byte 255, so one more fits
        ends = np.cumsum(sizes) - 1
        inner = np.ones(len(symbols), bool)
        inner[ends] = False
        symbols[inner] = np.frombuffer(b"".join(shard), np.uint8) + np.uint8(1)
        order = suffix_order(symbols)
        before = np.roll(symbols, 1)
        transforms.append(before[order])
        text = np.repeat(np.arange(len(shard)), sizes)
        offset = np.arange(len(symbols)) - (ends - sizes + 1)[text]
        places.append(np.stack([text[order] + at, offset[order], (sizes - 1)[text[order]] - offset[order]]))
    rows, block = merge_transforms(transforms, span)
    text, offset, left = np.concatenate(places, axis=1)[:, rows]
    whole = left >= span
    text, offset, block = text[whole], offset[whole], block[whole]
    first = np.flatnonzero(np.diff(block, prepend=-1))
    smallest = np.repeat(np.minimum.reduceat(ids[text], first), np.diff(np.r_[first, len(block)])) if len(first) else ids[text]
    found = ids[text] > smallest
    return text[found], offset[found]


def span_strings(texts: list[bytes], ids: list[int], tags: list[int], starts: list[int]) -> np.ndarray:
    """Every ``SPAN``-byte string of the given segments, as its hash and place."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes - SPAN + 1)
    count = np.cumsum(sizes - SPAN + 1)
    offset = np.arange(len(text)) - (count - sizes + SPAN - 1)[text]
    at = (ends - sizes)[text] + offset
    found = np.empty(len(text), STRINGS)
    found["hash"] = span_hashes(prefix_sums(CODES[np.frombuffer(b"".join(texts), np.uint8)]), at, at + SPAN)
    found["id"], found["tag"], found["start"] = np.array(ids)[text], np.array(tags)[text], np.array(starts)[text] + offset
    return found


def repeated_strings(strings: np.ndarray) -> np.ndarray:
    """Those of the strings that a smaller id has too."""
    order = np.lexsort((strings["id"], strings["hash"]))
    hashes, ids = strings["hash"][order], strings["id"][order]
    new = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    return strings[order[ids > np.repeat(ids[new], np.diff(np.r_[new, len(ids)]))]]


def removed_spans(docs: DataFrame) -> DataFrame:
    """``id, tag, spans``: the byte spans to remove, as pairs of unsigned 32-bit numbers, per document that has any."""
    n_parts = 1 << (4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    bits = n_parts.bit_length() - 1
    given = ("ids", "tags", "starts", "lengths", "anchors", "wordings")
    spans, asked = ("ids", "tags", "starts", "lengths"), ("ids", "tags", "starts", "lengths", "anchors")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2_000) for b in batches for at in range(0, b.num_rows, 2_000)):
            ids, tags = (batch[name].to_numpy(zero_copy_only=False) for name in ("id", "tag"))
            parts = []
            for block in text_blocks(batch["text"]):
                document, *rest = segments(block)
                parts.append((ids[block.first + document], tags[block.first + document], *rest))
            owner, tag, start, length, anchor, wording = (np.concatenate(x) for x in zip(*parts))
            rows = _rows_by_part((anchor >> np.uint64(64 - bits)).astype(np.int64), n_parts, dict(zip(given, (
                owner, tag, start, length, (anchor << np.uint64(bits)) >> np.uint64(32), wording))))
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Copies are settled; first copies of anchors with several wordings ask for a closer look."""
        owner, tag, start, length, anchor, wording = _unpack(rows, *given)
        order = np.lexsort((owner, length, wording, anchor))
        owner, tag, start, length, anchor, wording = (x[order] for x in (owner, tag, start, length, anchor, wording))
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        new = new_anchor | np.r_[True, (wording[1:] != wording[:-1]) | (length[1:] != length[:-1])]
        smallest = owner[np.flatnonzero(new)[np.cumsum(new) - 1]]
        group = np.cumsum(new_anchor) - 1
        heads = np.flatnonzero(new_anchor)
        mixed = (np.add.reduceat(new.astype(np.int64), heads) > 1) & (
            np.minimum.reduceat(smallest, heads) < np.maximum.reduceat(smallest, heads))
        copy, open_ = owner > smallest, (owner == smallest) & mixed[group]
        crowded = (np.add.reduceat(open_.astype(np.int64), heads) > MERGED_SEGMENTS)[group]
        length = np.where(open_ & crowded, length + np.uint8(CROWDED), length)
        out = []
        for kind, some in (("copy", copy), ("ask", open_)):
            columns = dict(zip(asked, (x[some] for x in (owner, tag, start, length, anchor))))
            out.append(_rows_by_part(_document_part(owner[some], n_parts), n_parts, columns).assign(
                kind=kind, range=rows["part"].iloc[0]))
        return pd.concat(out)

    compared = (docs.mapInArrow(ask, _schema(*given)).groupBy("part")
                    .applyInPandas(compare, _schema(*asked) + ", kind string, range int").checkpoint())

    def questions(rows: pd.DataFrame) -> pd.DataFrame:
        owner, tag, start, length, anchor = _unpack(rows, *asked)
        place = np.repeat(rows["range"].to_numpy(np.int32), [len(x) // 2 for x in rows["tags"]])
        asks = np.rec.fromarrays([start, length, anchor, place], names="start,length,anchor,range")
        order = np.lexsort((start, tag, owner))
        first = np.flatnonzero(np.r_[True, (np.diff(owner[order]) != 0) | (np.diff(tag[order].astype(int)) != 0)])
        return pd.DataFrame({"id": owner[order][first], "tag": tag[order][first].astype(np.int32),
                             "asks": [asks[part].tobytes() for part in np.split(order, first[1:])]})

    wanted = compared.where("kind = 'ask'").groupBy("part").applyInPandas(questions, "id long, tag int, asks binary").checkpoint()
    texts = docs.join(broadcast_if_small(wanted.select("id").distinct(), BROADCAST_IDS), "id", "left_semi").join(wanted, ["id", "tag"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("start", np.uint32), ("length", np.uint8), ("anchor", np.uint32), ("range", np.int32)])
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in ("range", "anchor", "id", "tag", "start", "text")}
            crowded: list[tuple[bytes, int, int, int]] = []
            for id_, tag, text, asks in zip(*(batch[name].to_pylist() for name in ("id", "tag", "text", "asks"))):
                data = text.encode()
                for start, length, anchor, place in np.frombuffer(asks, kind).tolist():
                    if length >= CROWDED:
                        crowded.append((data[start:start + length - CROWDED], id_, tag, start))
                        continue
                    for name, value in zip(columns, (place, anchor, id_, tag, start, data[start:start + length])):
                        columns[name].append(value)
            for at in range(0, len(crowded), 3_000):
                strings = span_strings(*map(list, zip(*crowded[at:at + 3_000])))
                place = (strings["hash"] >> np.uint64(64 - bits)).astype(np.int64)
                strings = strings[np.argsort(place, kind="stable")]
                edges = np.cumsum(np.bincount(place, minlength=n_parts))[:-1]
                for part, some in enumerate(np.split(strings, edges)):
                    if len(some):
                        for name, value in zip(columns, (part, PACKED_STRINGS, 0, 0, 0, some.tobytes())):
                            columns[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), (
                pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))], list(columns))

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        """Merge the transforms of one range, some anchors at a time so that the arrays stay in cache."""
        packed = rows["anchor"] == PACKED_STRINGS
        strings = repeated_strings(np.frombuffer(b"".join(rows["text"][packed]), STRINGS))
        rows = rows[~packed].sort_values("anchor", kind="stable")
        anchor, ids, texts = rows["anchor"].to_numpy(), rows["id"].to_numpy(np.int64), rows["text"].tolist()
        heads = np.flatnonzero(np.diff(anchor, prepend=-1))
        cuts = np.r_[heads[np.flatnonzero(np.diff(heads // MERGED_SEGMENTS, prepend=-1))], len(rows)].astype(np.int64)
        parts = [(a, *repeated_starts(texts[a:b], ids[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        text, offset = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([a + t for a, t, _ in parts], [o for *_, o in parts]))
        found = rows.iloc[text]
        owner = np.r_[found["id"].to_numpy(np.int64), strings["id"]]
        return _rows_by_part(_document_part(owner, n_parts), n_parts, {
            "ids": owner, "tags": np.r_[found["tag"].to_numpy(), strings["tag"]],
            "starts": np.r_[found["start"].to_numpy() + offset, strings["start"]], "lengths": np.full(len(owner), SPAN)})

    looked = (texts.mapInArrow(cut, "range int, anchor long, id long, tag int, start long, text binary")
                   .groupBy("range").applyInPandas(look, _schema(*spans)))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        owner, tag, start, length = _unpack(rows, *spans)
        order = np.lexsort((start, tag, owner))
        owner, tag, start = owner[order], tag[order], start[order].astype(np.int64)
        document = np.cumsum(np.r_[True, (owner[1:] != owner[:-1]) | (tag[1:] != tag[:-1])])
        reach = np.maximum.accumulate(start + length[order] + (document << 34)) - (document << 34)
        first = np.flatnonzero(np.r_[True, (np.diff(document) != 0) | (start[1:] > reach[:-1])])
        pairs = np.column_stack([start[first], reach[np.r_[first[1:], len(start)] - 1]]).astype(np.uint32)
        heads = np.flatnonzero(np.diff(document[first], prepend=0))
        return pd.DataFrame({"id": owner[first][heads], "tag": tag[first][heads].astype(np.int32),
                             "spans": [p.tobytes() for p in np.split(pairs, heads[1:])]})

    settled = compared.where("kind = 'copy'").select("part", *spans)
    return settled.unionByName(looked).groupBy("part").applyInPandas(join, "id long, tag int, spans binary")


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``kept`` (the bytes left, as binary), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))), "_text": F.coalesce("text", F.lit("")),
        "_tag": F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int")})
    found = removed_spans(keyed.select(F.col("_id").alias("id"), F.col("_tag").alias("tag"), F.col("_text").alias("text"))).checkpoint()
    found = broadcast_if_small(found.withColumnsRenamed({"id": "_id", "tag": "_tag", "spans": "_spans"}))

    results = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    own = [field for field in docs.schema.fields if field.name not in {"text", *(r.name for r in results)}]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            rows = []
            for text, packed in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist()):
                data, pairs = (text or "").encode(), np.frombuffer(packed or b"", np.uint32).reshape(-1, 2).tolist()
                ends = [0, *(end for _, end in pairs)]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in pairs), len(data)]))
                rows.append((kept, len(data), len(data) - len(kept), len(pairs)))
            made = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in own), *made], [f.name for f in [*own, *results]])

    joined = keyed.join(found, ["_id", "_tag"], "left")
    return joined.select(*[f.name for f in own], "text", "_spans").mapInArrow(cut, T.StructType([*own, *results]))
