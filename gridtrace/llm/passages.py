"""Near-duplicate passages across documents by compact windows.

A hash function orders the 5-word shingles of a text.  In the Cartesian tree
of that order, the subtree of a shingle is its compact window: every run of
shingles that contains the shingle and stays inside the window has it as its
min-hash.  So a few windows stand for all runs.

Each edit breaks several shingles, so two passages that are alike enough have
a run of :func:`shared_run` shingles word for word in common, and with it a
min-hash.  No pair depends on chance:

1.  Windows with the same min-hash and the same words around it are copies.
    The smallest document stands for them, and the others are linked with it.
2.  What is left under a min-hash differs.  Every window is compared with those
    of smaller documents, on the shingles around the min-hash.  A pair is kept
    if it connects two groups of windows or covers words of the larger document
    that no pair covered before.  A family that is connected and covered is done.
3.  The intervals are joined per pair of documents, and every candidate is
    verified on the shingles of both passages.

So all words that nearly repeat a passage of a smaller document are in a row,
and the rows connect all passages that are alike.  They name some of the smaller
documents, not each: many near copies take rows in proportion to their number.
Exact copies of a passage take one row each.  A run of one repeated word, or a
long passage that is barely alike and around no min-hash, can be missed.

Windows travel as packed arrays, one row per batch of documents and hash range.

Defined results: texts that are NULL, empty or shorter than a passage have no
windows; repeats inside one document do not count; rows without an id are
skipped; copies of a whole document are one long passage; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.functions.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from gridtrace.llm.bytetext import mix, prefix_sums, shingle_hashes, span_hashes, text_blocks, word_hashes
from gridtrace.session import ensure_checkpoint_dir, release_shuffles

SHINGLE_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
PAIRS = 8_192  # windows compared together
_PLACE = np.uint64(24)  # low bits of an ordering key that hold the position
_INTERVALS = "doc_id long, start long, end long, other_id long, other_start long, other_end long"


def shared_run(width: int) -> int:
    """Shingles in a row that two passages of at least ``width`` shingles have in common if they are alike enough."""
    runs = []
    for length in range(width, 4 * width):
        # An edit costs each side all shingles across it: at least one less than a shingle has words.
        edits = int(length * (1 - SIMILARITY) / (1 + SIMILARITY) / (SHINGLE_WORDS - 1))
        runs.append(-(-(length - SHINGLE_WORDS * edits) // (edits + 1)))
    return max(1, min(runs))


def smallest_keys(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Smallest keys of all runs of 1, 2, 4, ... up to ``longest`` shingles; the position breaks ties to the left."""
    runs = [(hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype=np.uint64)]
    while 2 << (len(runs) - 1) <= longest:
        half = 1 << (len(runs) - 1)
        runs.append(np.minimum(runs[-1][:-half], runs[-1][half:]))
    return runs


def run_centres(runs: list[np.ndarray], before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of ``width`` shingles inside a document, and the position of its min-hash."""
    n = len(runs[0])
    level = width.bit_length() - 1
    least = np.minimum(runs[level][:n - width + 1], runs[level][width - (1 << level):][:n - width + 1])
    ends = np.repeat(before[1:], np.diff(before))
    start = np.flatnonzero(np.arange(n - width + 1) + width <= ends[:n - width + 1])
    return start, (least[start] & np.uint64((1 << 24) - 1)).astype(np.int64)


def compact_windows(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first and last position of every compact window of at least ``width`` shingles.

    ``before`` holds where each document starts; windows stay inside documents.
    """
    n = len(hashes)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    runs = smallest_keys(hashes, max(width, int(np.diff(before).max())))
    centre = np.unique(run_centres(runs, before, width)[1])
    document = np.searchsorted(before, centre, "right") - 1
    low, high, own = before[document], before[document + 1], runs[0][centre] >> _PLACE
    first, last = centre.copy(), centre.copy()
    for step in range(len(runs) - 1, -1, -1):
        size, smallest = 1 << step, runs[step]
        start = first - size
        first = np.where((start >= low) & (smallest[np.clip(start, 0, len(smallest) - 1)] >> _PLACE > own), start, first)
        start = last + 1
        last = np.where((start + size <= high) & (smallest[np.clip(start, 0, len(smallest) - 1)] >> _PLACE >= own), last + size, last)
    return centre, first, last


def _hash_ranges(docs: DataFrame) -> int:
    """A power of two, so that the first bits of a hash name its range."""
    return 1 << (2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()


def _pack(hashes: np.ndarray, ranges: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per hash range with the bytes of its part of every column, and 32 more bits of the hashes."""
    bits = ranges.bit_length() - 1
    place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[order], np.arange(ranges + 1))
    columns = {"hashes": ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32), **columns}
    packed = {"range": pa.array(range(ranges), pa.int32())}
    for name, values in columns.items():
        values = values[order]
        packed[name] = pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(packed)


def _unpack(rows: pd.DataFrame, name: str, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind).astype(np.int64)


def _several_owners(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether another document has the same key."""
    order = np.lexsort((owner, keys))
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][:len(keys)])
    last = np.r_[first[1:], len(keys)][:len(first)] - 1
    several = np.zeros(len(keys), bool)
    several[order] = np.repeat(owner[order][first] != owner[order][last], last - first + 1)
    return several


def _intervals(width: int, own: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> pd.DataFrame:
    """Where to compare two documents: their common window, and at least a passage's length around the min-hash.

    Both sides are given as ``owner, centre, left, right``.
    """
    left, right = (np.maximum(np.minimum(own[i], other[i]), width - 1) for i in (2, 3))
    return pd.DataFrame({"doc_id": own[0], "start": np.maximum(own[1] - left, 0), "end": own[1] + right + 1,
                         "other_id": other[0], "other_start": np.maximum(other[1] - left, 0), "other_end": other[1] + right + 1})


def matched_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, start, end, other_id, other_start, other_end``: windows whose words all stand in a smaller document.

    Rows without ``other_id`` are windows that share a min-hash with different
    ones: the min-hash stands at ``other_start``, the window from ``start`` to ``end``.
    """
    ranges, run = _hash_ranges(docs), shared_run(width)
    half = run // 2  # a shared run reaches that far from its min-hash, to the left or to the right

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 2_000) for b in batches for at in range(0, b.num_rows, 2_000)):
            found = []
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                hashes, before = shingle_hashes(*word_hashes(block), SHINGLE_WORDS)
                ordered = mix(hashes)
                centre, first, last = compact_windows(ordered, before, run)
                # In looping text the same shingle is the centre again and again, closer than a passage is long.
                again = np.zeros(len(centre), bool)
                again[1:] = (ordered[centre[1:]] == ordered[centre[:-1]]) & (np.diff(centre) < run)
                long = np.diff(before)[np.searchsorted(before, centre, "right") - 1] >= width
                centre, first, last = (x[long & ~again] for x in (centre, first, last))
                document = np.searchsorted(before, centre, "right") - 1
                low, high, sums = before[document], before[document + 1], prefix_sums(hashes)
                around = [(span_hashes(sums, np.maximum(centre - a, low), np.minimum(centre + b + 1, high)) >> np.uint64(32)).astype(np.uint32)
                          for a, b in ((width - 1, width - 1), (half, 0), (0, half))]
                found.append((mix(ordered[centre]), ids[block.first + document].astype(np.int64),
                              *(x.astype(np.uint32) for x in (centre - low, centre - first, last - centre)), *around))
            hashes, *columns = (np.concatenate(x) for x in zip(*found))
            yield _pack(hashes, ranges, dict(zip(names, columns)))

    names = ["owners", "centres", "left", "right", "words", "before", "after"]

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owner = _unpack(rows, "hashes"), _unpack(rows, "owners", np.int64)
        centre, left, right, words, before, after = (_unpack(rows, name) for name in names[1:])
        order = np.lexsort((centre, owner, words, hashes))
        hashes, owner, centre, left, right, words, before, after = (
            x[order] for x in (hashes, owner, centre, left, right, words, before, after))
        new = np.r_[True, (np.diff(hashes) != 0) | (np.diff(words) != 0)][:len(hashes)]
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        window = (owner, centre, left, right)
        copy = owner != owner[head]
        copies = _intervals(width, tuple(x[copy] for x in window), tuple(x[head[copy]] for x in window))
        hashes, owner, centre, left, right, before, after = (x[new] for x in (hashes, owner, centre, left, right, before, after))
        some = _several_owners((hashes << 31) ^ before, owner) | _several_owners((hashes << 31) ^ after, owner)
        differ = pd.DataFrame({"doc_id": owner, "start": centre - left, "end": centre + right + 1,
                               "other_id": None, "other_start": centre, "other_end": None})[some]
        return pd.concat([x for x in (copies, differ) if len(x)] or [copies]).astype({"other_id": "Int64", "other_end": "Int64"})

    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(ask, "range int, hashes binary, " + ", ".join(f"{name} binary" for name in names))
                .groupBy("range").applyInPandas(match, _INTERVALS))


def earlier_places(shingles: np.ndarray) -> np.ndarray:
    """For every place in each row, the last one before it with the same shingle, or -1."""
    order = np.argsort(shingles, axis=1, kind="stable").astype(np.int16)
    ordered = np.take_along_axis(shingles, order, 1)
    found = np.full(shingles.shape, -1, np.int16)
    np.put_along_axis(found, order[:, 1:], np.where(ordered[:, 1:] == ordered[:, :-1], order[:, :-1], np.int16(-1)), 1)
    return found


def distinct_counts(earlier: np.ndarray) -> np.ndarray:
    """How many different shingles row ``i`` has from ``start`` to ``end``, at ``[i, start, end]``."""
    places = np.arange(earlier.shape[1])
    new = (earlier[:, None, :] < places[:, None]) & (places >= places[:, None])
    counts = np.zeros((*earlier.shape, len(places) + 1), np.int16)
    np.cumsum(new, axis=2, out=counts[:, :, 1:])
    return counts


def alike_part(places: np.ndarray, earlier: np.ndarray, counts: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which places of each window lie in a stretch of at least ``width`` shingles that is alike enough to one of another.

    ``places`` says where the other window has each shingle (-1: nowhere), and
    ``counts[row]`` how many different shingles that has.  Without such a
    stretch, the end is 0.
    """
    n = places.shape[1]
    shared = places >= 0
    lowest = np.where(shared, places, np.int16(n))
    low, high = lowest, places
    common, own = shared.astype(np.int16), np.ones(places.shape, np.int16)
    first, last = np.full(len(places), n), np.zeros(len(places), np.int64)
    for length in range(2, n + 1):
        # From all stretches one shingle shorter to those of this length.
        new = earlier[:, length - 1:] < np.arange(n - length + 1)
        low, high = np.minimum(low[:, :-1], lowest[:, length - 1:]), np.maximum(high[:, :-1], places[:, length - 1:])
        common, own = common[:, :-1] + (new & shared[:, length - 1:]), own[:, :-1] + new
        if length >= width:
            start = np.minimum(low, n - width)
            other = counts[row[:, None], start, np.maximum(high + 1, start + width)]
            alike = common >= SIMILARITY * (own + other - common) - 1e-9
            some = alike.any(1)
            first = np.where(some, np.minimum(first, alike.argmax(1)), first)
            last = np.where(some, np.maximum(last, n - alike[:, ::-1].argmax(1)), last)
    # Words at the ends that are not shared do not count.
    inside = shared & (np.arange(n) >= first[:, None]) & (np.arange(n) < last[:, None])
    return inside.argmax(1), np.where(inside.any(1), n - inside[:, ::-1].argmax(1), 0)


class WindowFamilies:
    """Windows with the same min-hash, and the links that connect and cover all that is alike among them.

    ``shingles`` has a row per window with its min-hash in the middle, and 0
    outside the document.  Rows are sorted by ``family`` and ``owner``.
    """

    def __init__(self, family: np.ndarray, owner: np.ndarray, shingles: np.ndarray, width: int):
        self.family, self.owner, self.width, self.n = family, owner, width, 2 * width - 1
        # Shingle codes are odd, so places outside the document differ from all others.
        self.earlier = earlier_places(np.where(shingles > 0, shingles, 2 * np.arange(1, self.n + 1, dtype=np.uint32)))
        self.loops = (self.earlier >= 0).any(1)
        # Only shingles that another document has under the same min-hash can be shared.
        holder, column = np.nonzero(shingles)
        keys = (family[holder] << 32) | shingles[holder, column]
        some = _several_owners(keys, owner[holder])
        holder, column = holder[some], column[some]
        first, items = np.unique(keys[some], return_index=True, return_inverse=True)[1:]
        self.items = np.zeros(shingles.shape, np.int32)
        self.items[holder, column] = items + 1
        self.sizes = np.bincount(holder, minlength=len(family))
        # What smaller documents have of each window, and how much of that is covered by links.
        smaller = np.zeros(shingles.shape, bool)
        smaller[holder, column] = owner[holder[first]][items] < owner[holder]
        self.low = np.where(smaller.any(1), smaller.argmax(1), self.n)
        self.high = np.where(smaller.any(1), self.n - smaller[:, ::-1].argmax(1), 0)
        self.first, self.last = np.full(len(family), self.n), np.zeros(len(family), np.int64)
        self.root = np.arange(len(family))
        self.places = np.full((2, len(first) + 1), -1, np.int16)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and one of a smaller document: those that connect two groups or cover more words.

        In each round, the first window left of every family is compared with the others.
        """
        found = [np.zeros((2, 0), np.int64)]
        members = np.flatnonzero(self.sizes >= SIMILARITY * self.width)
        while len(members):
            head = np.diff(self.family[members], prepend=-1) != 0
            near, rest = members[head], members[~head]
            pivot = near[np.cumsum(head) - 1][~head]
            asked = np.flatnonzero((self.root[rest] != self.root[pivot]) | ~self._covered(rest))
            row, column = np.nonzero(self.items[near])
            items = self.items[near[row], column]
            self.places[0, items[::-1]], self.places[1, items] = column[::-1], column
            stay = np.ones(len(rest), bool)
            for part in (asked[at:at + PAIRS] for at in range(0, len(asked), PAIRS)):
                own, other = rest[part], pivot[part]
                first, last, within = self._compare(own, other)
                stay[part[within]] = False
                linked = (last > 0) & (self.owner[own] != self.owner[other])
                own, other, first, last = (x[linked] for x in (own, other, first, last))
                gain = (first < self.first[own]) | (last > self.last[own]) | (self.root[own] != self.root[other])
                found.append(np.stack([own[gain], other[gain]]))
                self.first[own], self.last[own] = np.minimum(self.first[own], first), np.maximum(self.last[own], last)
                joined = np.arange(len(self.root))
                joined[self.root[own]] = self.root[other]
                self.root = joined[self.root]
            self.places[:, items] = -1
            members = self._unsettled(rest[stay])
        return tuple(np.concatenate(found, axis=1))

    def _covered(self, members: np.ndarray) -> np.ndarray:
        return (self.first[members] <= self.low[members]) & (self.last[members] >= self.high[members])

    def _unsettled(self, members: np.ndarray) -> np.ndarray:
        """Without the families that are connected and covered."""
        if not len(members):
            return members
        starts = np.flatnonzero(np.diff(self.family[members], prepend=-1))
        roots = self.root[members]
        settled = np.minimum.reduceat(self._covered(members), starts) & (
            np.minimum.reduceat(roots, starts) == np.maximum.reduceat(roots, starts))
        return members[~np.repeat(settled, np.diff(np.r_[starts, len(members)]))]

    def _compare(self, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The part of each window that is alike, as in :func:`alike_part`, and whether that holds all its shared shingles."""
        columns, items = np.arange(self.n), self.items[own]
        before, after = self.places[0][items], self.places[1][items]
        # Of several places, the one nearer to the window's own.
        places = np.where(np.abs(before - columns) <= np.abs(after - columns), before, after)
        shared = places >= 0
        common = shared.sum(1)
        first, last = shared.argmax(1), self.n - shared[:, ::-1].argmax(1)
        span = last - first
        length = np.maximum(span, self.width)
        back = np.maximum(places.max(1) - np.where(shared, places, self.n).min(1) + 1, self.width)
        different = (shared & (self.earlier[own] < 0)).sum(1)
        whole = different >= SIMILARITY * (length + back - different) - 1e-9
        # A part can only be alike if at most one of nine shingles in it is missing, or if shingles repeat.
        score = np.zeros((len(own), self.n + 1), np.int64)
        np.cumsum(np.where(shared, 1, -8), axis=1, out=score[:, 1:])
        able = (score[:, self.width:] >= np.minimum.accumulate(score[:, :-self.width], axis=1)).any(1)
        able |= self.loops[own] | self.loops[other]
        last[~whole] = 0
        parts = np.flatnonzero(~whole & able & (common >= SIMILARITY * self.width))
        for part in (parts[at:at + PAIRS // 8] for at in range(0, len(parts), PAIRS // 8)):
            windows, row = np.unique(other[part], return_inverse=True)
            first[part], last[part] = alike_part(places[part], self.earlier[own[part]], distinct_counts(self.earlier[windows]), row, self.width)
        return first, last, (common == self.sizes[own]) & (last - first == span)


def near_windows(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Windows that are nearly like one of a smaller document, in the form of :func:`matched_windows`.

    ``windows`` has those to compare (``doc_id, start, end, centre``).
    """
    ranges = _hash_ranges(docs)
    wanted = windows.groupBy("doc_id").agg(*(F.collect_list(name).alias(name) for name in ("start", "end", "centre")))
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            found = []
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                hashes, before = shingle_hashes(*word_hashes(block), SHINGLE_WORDS)
                start, end, centre = (batch[name].slice(block.first, len(block)) for name in ("start", "end", "centre"))
                document = np.repeat(np.arange(len(block)), centre.value_lengths().to_numpy(zero_copy_only=False))
                start, end, centre = (x.flatten().to_numpy(zero_copy_only=False) for x in (start, end, centre))
                # A row that repeats an id may have a shorter text than the one with the window.
                inside = before[document] + end <= before[document + 1]
                start, end, centre, document = (x[inside] for x in (start, end, centre, document))
                at = before[document] + centre
                around = at[:, None] + np.arange(1 - width, width)
                codes = np.where((around >= before[document][:, None]) & (around < before[document + 1][:, None]),
                                 hashes[np.clip(around, 0, max(len(hashes) - 1, 0))].astype(np.uint32) | np.uint32(1), np.uint32(0))
                found.append((mix(mix(hashes[at])), ids[block.first + document].astype(np.int64),
                              *(x.astype(np.uint32) for x in (centre, centre - start, end - 1 - centre)), codes))
            hashes, *columns = (np.concatenate(x) for x in zip(*found))
            yield _pack(hashes, ranges, dict(zip(names, columns)))

    names = ["owners", "centres", "left", "right", "shingles"]

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owner = _unpack(rows, "hashes"), _unpack(rows, "owners", np.int64)
        centre, left, right = (_unpack(rows, name) for name in names[1:4])
        shingles = np.frombuffer(b"".join(rows["shingles"]), np.uint32).reshape(-1, 2 * width - 1)
        order = np.lexsort((centre, owner, hashes))
        hashes, owner, centre, left, right, shingles = (x[order] for x in (hashes, owner, centre, left, right, shingles))
        family = np.cumsum(np.r_[True, np.diff(hashes) != 0][:len(hashes)])
        own, other = WindowFamilies(family, owner, shingles, width).links()
        window = (owner, centre, left, right)
        # A long passage can be alike as a whole and still differ around some of its min-hashes.
        return _intervals(2 * width, tuple(x[own] for x in window), tuple(x[other] for x in window))

    return (texts.mapInArrow(ask, "range int, hashes binary, " + ", ".join(f"{name} binary" for name in names))
                 .groupBy("range").applyInPandas(match, _INTERVALS))


def join_intervals(windows: DataFrame) -> DataFrame:
    """Join the overlapping intervals of a pair of documents into one candidate with its counterpart."""
    parts = 4 * int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "other_id", "start"])
        keys, start, end = rows[["doc_id", "other_id"]].to_numpy(), rows["start"].to_numpy(), rows["end"].to_numpy()
        pair = np.cumsum(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
        # Running ends per pair: pairs are kept apart by an offset larger than any text.
        reach = np.maximum.accumulate(end + (pair << 40)) - (pair << 40)
        first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (start[1:] > reach[:-1])])
        return pd.DataFrame({"doc_id": keys[first, 0], "start": start[first], "end": np.maximum.reduceat(end, first),
                             "other_id": keys[first, 1], "other_start": np.minimum.reduceat(rows["other_start"].to_numpy(), first),
                             "other_end": np.maximum.reduceat(rows["other_end"].to_numpy(), first)})

    part = F.pmod(F.xxhash64("doc_id", "other_id"), F.lit(parts))
    return windows.groupBy(part).applyInPandas(join, _INTERVALS)


def _places(own: np.ndarray, other: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where ``other`` has the shared shingles at ``at``; of several places, the one that goes on from those before."""
    keys = np.sort((other.astype(np.int64) << 32) | np.arange(len(other)))
    code = own[at].astype(np.int64) << 32
    low, high = np.searchsorted(keys, code), np.searchsorted(keys, code + (1 << 32))
    place = keys[low] & 0xFFFFFFFF
    sure = np.flatnonzero(high - low == 1)
    if len(sure) == len(at):
        return place
    known = sure[np.maximum(np.searchsorted(sure, np.arange(len(at)), "right") - 1, 0)] if len(sure) else np.zeros(len(at), np.int64)
    likely = np.clip(place[known] + at - at[known], 0, len(other))
    after = np.clip(np.searchsorted(keys, code | likely), low, high - 1)
    before = np.maximum(after - 1, low)
    after, before = keys[after] & 0xFFFFFFFF, keys[before] & 0xFFFFFFFF
    return np.where(np.abs(after - likely) <= np.abs(before - likely), after, before)


def passage_spans(own: np.ndarray, other: np.ndarray, width: int) -> Iterator[tuple[int, int, int, int, float]]:
    """Near-duplicate stretches of two shingle sequences: both spans and their Jaccard similarity.

    If they are not alike enough as a whole, the longest stretch from every shared run on is taken.
    Stretches may overlap.  One that is a little short of a passage is taken with words beside it.
    """
    at = np.flatnonzero(np.isin(own, other))
    if min(len(own), len(other)) < width or len(at) < SIMILARITY * width:
        return

    def widened(start: int, end: int, n: int) -> tuple[int, int]:
        end = min(n, max(end, start + width))
        return int(max(0, min(start, end - width))), int(end)

    def compared(start: int, end: int, start_back: int, end_back: int) -> tuple[int, int, int, int, float]:
        spans = *widened(start, end, len(own)), *widened(start_back, end_back, len(other))
        here, there = np.unique(own[spans[0]:spans[1]]), np.unique(other[spans[2]:spans[3]])
        common = len(np.intersect1d(here, there, assume_unique=True))
        return *spans, common / (len(here) + len(there) - common)

    back = np.flatnonzero(np.isin(other, own))
    whole = compared(at[0], at[-1] + 1, back[0], back[-1] + 1)
    if whole[-1] >= SIMILARITY:
        yield whole
        return
    place = _places(own, other, at)
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(place) != 1)])
    last = np.r_[first[1:], len(at)] - 1
    reached = 0
    for i in range(len(first)):
        length = np.maximum(at[last[i:]] + 1 - at[first[i]], width)
        low, high = np.minimum.accumulate(place[first[i:]]), np.maximum.accumulate(place[last[i:]]) + 1
        common = last[i:] + 1 - first[i]
        alike = np.flatnonzero(common >= SIMILARITY * (length + np.maximum(high - low, width) - common))
        if len(alike) and at[last[i + alike[-1]]] >= reached:
            k = alike[-1]
            found = compared(at[first[i]], at[last[i + k]] + 1, low[k], high[k])
            if found[-1] >= SIMILARITY:
                reached = at[last[i + k]] + 1
                yield found


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that nearly repeat one of a smaller document, with enough of their sources to connect all that are alike.

    ``doc_id, start_word, end_word, source_id, source_start, source_end, similarity``, words counted from 0, ends excluded.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    width = min_words - SHINGLE_WORDS + 1
    windows = matched_windows(docs, width).checkpoint()
    release_shuffles(docs.sparkSession)
    differ = windows.where("other_id IS NULL").select("doc_id", "start", "end", F.col("other_start").alias("centre"))
    near = near_windows(docs, differ, width)
    pairs = join_intervals(windows.where("other_id IS NOT NULL").unionByName(near)).checkpoint()
    del near
    release_shuffles(docs.sparkSession)
    wanted = (pairs.select("doc_id", "start", "end")
                   .union(pairs.select("other_id", "other_start", "other_end")).distinct()
                   .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint())
    texts = (docs.select(F.col("doc_id").cast("long"), "text")
                 .join(broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi").join(wanted, "doc_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for block in text_blocks(batch["text"]):
                hashes, before = shingle_hashes(*word_hashes(block), SHINGLE_WORDS)
                rows = [{"id": ids[block.first + i], "from": s["start"], "to": s["end"],
                         "shingles": hashes[before[i] + s["start"]:min(before[i] + s["end"], before[i + 1])].astype(np.uint32).tobytes()}
                        for i in range(len(block)) for s in batch["spans"][block.first + i].as_py()]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("id", pa.int64()), ("from", pa.int64()), ("to", pa.int64()), ("shingles", pa.binary())]))

    pieces = texts.mapInArrow(cut, "id long, from long, to long, shingles binary").checkpoint()
    del texts
    release_shuffles(docs.sparkSession)
    side = lambda a, b, c, name: pieces.select(F.col("id").alias(a), F.col("from").alias(b), F.col("to").alias(c), F.col("shingles").alias(name))
    compared = (pairs.join(side("doc_id", "start", "end", "own"), ["doc_id", "start", "end"])
                     .join(side("other_id", "other_start", "other_end", "other"), ["other_id", "other_start", "other_end"]))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(r.doc_id, r.start + s, r.start + e + SHINGLE_WORDS - 1, r.other_id, r.other_start + os,
                     r.other_start + oe + SHINGLE_WORDS - 1, alike)
                    for r in batch.itertuples() for s, e, os, oe, alike in
                    passage_spans(np.frombuffer(r.own, np.uint32), np.frombuffer(r.other, np.uint32), width)]
            yield pd.DataFrame(rows, columns=["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "similarity"])

    return compared.mapInPandas(verify, "doc_id long, start_word long, end_word long, source_id long, source_start long, "
                                        "source_end long, similarity double").distinct()


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the given word spans; a document that had only repeated words has an empty text."""
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans")).checkpoint()
    # Documents hold any number of spans, so these are counted and not the rows.
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0

    def without(text: str, cuts: list[dict]) -> str:
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        kept, at = [], 0
        for start, end in sorted((c["start_word"], c["end_word"]) for c in cuts):
            first, last = words[start][0], words[end - 1][1]
            kept.append(text[at:max(first, at)])
            at = max(at, last)
        return "".join([*kept, text[at:]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            texts = [without(t, c) if c else t for t, c in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names], names)

    names = docs.columns
    joined = docs.join(F.broadcast(spans) if n_spans <= BROADCAST_MAX_ROWS else spans, docs["doc_id"] == spans["_id"], "left")
    return joined.select(*names, "spans").mapInArrow(cut, docs.schema)
