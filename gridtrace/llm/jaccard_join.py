"""Exact Jaccard join of documents on word shingles, as a metric-space join.

Two documents link when their shingle sets are at most ``1 - similarity``
apart in Jaccard distance.  The join runs in three steps:

1.  Every shingle's document frequency is counted over distinct sets.  A
    document can only link if enough of its shingles occur elsewhere, so most
    documents leave here.
2.  Documents that share one of their rarest shingles (as many as a link may
    leave unshared, plus one) form families.  Linked documents always share one.
3.  In a family, pivots create Voronoi regions.  By the triangle inequality
    only documents near a border are copied into the neighbouring region, and
    the regions are joined recursively.

Equal sets count once throughout, so a group of copies of any size is one
element.  Families beyond a limit are dealt over several tasks.  Frequencies
travel as packed arrays, one row per batch of documents and hash range.

Sets are sets of 64-bit shingle hashes.

Defined results: a document without text or words has no shingles and is its
own component; rows that repeat a document get the same answer; a row without
an id takes the component of its equal texts, if any has an id; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.llm.bytetext import mix, shingle_hashes, text_blocks, word_hashes
from gridtrace.llm.components import smallest_reachable
from gridtrace.session import ensure_checkpoint_dir, release_shuffles

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
FAMILY_ROWS = 4_096
BATCH_DOCS = 2_000  # documents whose shingles are in memory together
MOST = 255  # document frequencies beyond this count as equal


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    for block in text_blocks(column):
        hashes, before = shingle_hashes(*word_hashes(block), size)
        for start, end in zip(before[:-1], before[1:]):
            yield np.unique(hashes[start:end])


def digest(hashes: np.ndarray) -> bytes:
    """Sixteen bytes that tell sets apart; empty for the empty set."""
    return np.array([hashes.sum(dtype=np.uint64), mix(hashes ^ np.uint64(len(hashes))).sum(dtype=np.uint64)]).tobytes() \
        if len(hashes) else b""


def _hash_ranges(spark: SparkSession) -> int:
    """A power of two, so that the first bits of a hash name its range."""
    return 1 << (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()


def documents_with_frequencies(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, frequencies`` for each document.

    ``frequencies`` holds one byte per shingle in hash order, or NULL when too
    few shingles occur in another set for any link.
    """
    ranges = _hash_ranges(docs.sparkSession)
    bits = ranges.bit_length() - 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        parts = (batch.slice(at, BATCH_DOCS) for batch in batches for at in range(0, batch.num_rows, BATCH_DOCS))
        for number, batch in enumerate(parts):
            sets = list(shingle_sets(batch["text"], size))
            name = (TaskContext.get().partitionId() << 32) + number
            sizes = np.array([len(s) for s in sets])
            digests = [digest(s) for s in sets]
            short = np.array([np.frombuffer(d or bytes(16), np.uint32)[0] for d in digests], np.uint32)
            hashes = np.concatenate(sets)
            place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
            owner = np.repeat(np.arange(len(sets), dtype=np.int64), sizes)
            order = np.argsort(place.astype(np.uint16) if bits <= 16 else place, kind="stable")
            hashes = ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)[order]
            owner, edges = owner[order], np.searchsorted(place[order], np.arange(ranges + 1))
            rows = []
            for r in range(ranges):
                part = slice(edges[r], edges[r + 1])
                first = np.flatnonzero(np.diff(owner[part], prepend=-1))
                rows.append((name, r, hashes[part].tobytes(), owner[part][first].astype(np.uint32).tobytes(),
                             np.diff(np.r_[first, edges[r + 1] - edges[r]]).astype(np.uint32).tobytes(),
                             short[owner[part][first]].tobytes(), None, None, None))
            home = int(mix(np.array([name], np.uint64))[0] % np.uint64(ranges))
            rows.append((name, home, None, None, None, None, batch["doc_id"].to_pylist(), sizes.tolist(), digests))
            yield pa.RecordBatch.from_pylist([dict(zip(asked, row)) for row in rows], pa.schema(
                [("batch", pa.int64()), ("range", pa.int32()), *((c, pa.binary()) for c in asked[2:6]),
                 ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary()))]))

    asked = ["batch", "range", "hashes", "owners", "counts", "sets", "doc_ids", "sizes", "digests"]
    schema = ("batch long, range int, hashes binary, owners binary, counts binary, sets binary, "
              "doc_ids array<long>, sizes array<long>, digests array<binary>")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Replace hashes by the number of distinct sets that hold them."""
        packed = rows["hashes"].notna()
        parts = [np.frombuffer(h, np.uint32) for h in rows.loc[packed, "hashes"]]
        sets = [np.repeat(np.frombuffer(s, np.uint32), np.frombuffer(c, np.uint32))
                for s, c in zip(rows.loc[packed, "sets"], rows.loc[packed, "counts"])]
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        pairs = np.unique((hashes.astype(np.uint64) << np.uint64(32)) | (np.concatenate(sets) if sets else hashes))
        values, found = np.unique(pairs >> np.uint64(32), return_counts=True)
        found = np.minimum(found, MOST).astype(np.uint8)
        rows.loc[packed, "hashes"] = [found[np.searchsorted(values, p)].tobytes() for p in parts]
        return rows.assign(sets=None)

    def collect(rows: pd.DataFrame) -> pd.DataFrame:
        """Put each document's frequencies together again."""
        members = rows[rows["doc_ids"].notna()].iloc[0]
        rows = rows[rows["hashes"].notna()].sort_values("range")
        frequency = np.concatenate([np.frombuffer(h, np.uint8) for h in rows["hashes"]])
        owner = np.concatenate([np.repeat(np.frombuffer(o, np.uint32), np.frombuffer(c, np.uint32))
                                for o, c in zip(rows["owners"], rows["counts"])])
        few = len(members["doc_ids"]) <= 1 << 16
        frequency = frequency[np.argsort(owner.astype(np.uint16) if few else owner, kind="stable")]
        sizes = np.array(members["sizes"])
        ends = np.cumsum(sizes)
        shared = np.diff(np.r_[0, np.cumsum(frequency > 1)][np.r_[0, ends]])
        able = (sizes > 0) & (100 * shared >= percent * sizes)
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(x) else int(x) for x in members["doc_ids"]], "Int64"),
            "n_shingles": sizes, "digest": list(members["digests"]),
            "frequencies": [frequency[e - s:e].tobytes() if a else None for e, s, a in zip(ends, sizes, able)]})

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, schema)
                .groupBy("range").applyInPandas(count, schema)
                .groupBy("batch").applyInPandas(collect, "doc_id long, n_shingles long, digest binary, frequencies binary"))


class Region:
    """Sets of one family with union-find over their links."""

    def __init__(self, sets: list[np.ndarray], percent: int, known: np.ndarray | None = None):
        self.percent, self.radius = percent, 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets])
        values, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.marked = np.zeros(len(values), bool)
        first, own = np.unique(np.arange(len(sets)) if known is None else known, return_index=True, return_inverse=True)[1:]
        self.root = first[own]

    def join(self) -> np.ndarray:
        """The component of every set."""
        waiting = [np.arange(len(self.sizes))]
        while waiting:
            members = waiting.pop()
            while len(members) > 1 and (self.root[members] != self.root[members[0]]).any():
                near, far = members[0], None
                from_near = self._distances(near, members)
                far = members[int(from_near.argmax())]
                from_far = self._distances(far, members)
                left = ~((members == near) | (members == far))
                members, from_near, from_far = members[left], from_near[left], from_far[left]
                # A link from the near region into the far one starts inside this window.
                home = from_near <= from_far
                window = home & (from_far <= from_near + 2 * self.radius)
                if 2 * window.sum() < home.sum():
                    waiting.append(members[home])
                    members = members[~home | window]
        return self.root

    def _distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distances from a pivot, linking what is close enough."""
        own = self.items[self.starts[pivot]:self.starts[pivot + 1]]
        self.marked[own] = True
        lengths = self.sizes[members]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self.starts[members] - (ends - lengths), lengths)
        common = np.add.reduceat(self.marked[self.items[at]], ends - lengths, dtype=np.int64)
        self.marked[own] = False
        union = lengths + len(own) - common
        linked = np.unique(np.r_[self.root[pivot], self.root[members[100 * common >= self.percent * union]]])
        if len(linked) > 1:
            self.root[np.isin(self.root, linked)] = linked[0]
        return 1 - common / union


def _spread_large_families(members: DataFrame, shared: DataFrame, percent: int, family_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Deal the sets of families beyond ``family_rows`` over several tasks.

    Returns the members left, with ``known`` for sets that are already linked, and
    the links found.  Each set is first compared with the centre it shares most
    rare shingles with (``shared``: ``digest, shingle, centre``).  Only sets that
    share a rare shingle with another component can gain by more comparisons.  They
    are dealt into parts, and every two parts of a family meet in a task.
    """
    members = members.select("family", "digest", "hashes", F.col("digest").alias("known"))
    large = members.groupBy("family").count().where(F.col("count") > family_rows).select("family").checkpoint()
    if large.isEmpty():
        return members, None
    large = broadcast_if_small(large)
    chosen = members.join(large, "family").select("digest", "family", "hashes").checkpoint()
    shared = shared.join(chosen.select("digest"), "digest").checkpoint()
    nearest = (shared.where("digest != centre").groupBy("digest", "centre").count()
                     .groupBy("digest").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre")))
    centres = chosen.select(F.col("digest").alias("centre"), F.col("hashes").alias("other"))
    common = F.size(F.array_intersect("hashes", "other"))
    links = (chosen.join(nearest, "digest").join(centres, "centre")
                   .where(100 * common >= percent * (F.size("hashes") + F.size("other") - common))
                   .select(F.col("digest").alias("a"), F.col("centre").alias("b")).checkpoint())
    roots = smallest_reachable(links).select(F.col("node").alias("digest"), "root")
    shared = shared.join(roots, "digest", "left").select("digest", "shingle", F.coalesce("root", "digest").alias("known"))
    mixed = shared.groupBy("shingle").agg(F.min("known").alias("least"), F.max("known").alias("most")).where("least != most")
    open_sets = shared.join(mixed, "shingle", "left_semi").select("digest", "known").distinct()
    left = chosen.join(open_sets, "digest").checkpoint()
    parts = left.groupBy("family").agg(F.ceil(2 * F.count("*") / family_rows).alias("parts"))
    own = F.pmod(F.xxhash64("digest"), F.col("parts"))
    # A part meets itself in its meetings with others; a family of one or two parts needs one task.
    meetings = F.when(F.col("parts") <= 2, F.array(F.lit("0"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != own),
        lambda other: F.concat_ws("-", F.least(own, other), F.greatest(own, other))))
    dealt = (left.join(broadcast_if_small(parts.checkpoint()), "family").withColumn("meeting", F.explode(meetings))
                 .withColumn("family", F.concat("family", F.col("meeting").cast("binary"))))
    return members.join(large, "family", "left_anti").unionByName(dealt.select(members.columns)), links


def jaccard_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                       family_rows: int = FAMILY_ROWS) -> DataFrame:
    """``doc_id, n_shingles, digest, component_id``: the smallest id each document reaches over links."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = documents_with_frequencies(docs, size, percent).checkpoint()
    release_shuffles(docs.sparkSession)
    classes = (known.where(F.col("n_shingles") > 0).groupBy("digest")
                    .agg(F.min("doc_id").alias("first_id"), F.max("frequencies").alias("frequencies")).checkpoint())
    able = classes.where(F.col("frequencies").isNotNull() & F.col("first_id").isNotNull())

    def rare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found, first_id, frequencies in zip(shingle_sets(batch["text"], size), batch["first_id"].to_pylist(),
                                                    batch["frequencies"].to_pylist()):
                counts = np.frombuffer(frequencies, np.uint8)
                if len(counts) == len(found):  # else another text under a repeated id
                    rare = np.lexsort((found, counts))[:len(found) - -(-percent * len(found) // 100) + 1]
                    rows.append({"digest": digest(found), "first_id": first_id, "hashes": found.view(np.int64),
                                 "rare": found[rare[counts[rare] > 1]].view(np.int64)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("digest", pa.binary()), ("first_id", pa.int64()), ("hashes", pa.list_(pa.int64())), ("rare", pa.list_(pa.int64()))]))

    # With few ids, only the texts still needed are moved to their frequencies.
    texts = (docs.select(F.col("doc_id").cast("long").alias("first_id"), "text")
                 .join(broadcast_if_small(able.select("first_id")), "first_id", "left_semi")
                 .join(able.select("first_id", "frequencies"), "first_id"))
    sets = (texts.mapInArrow(rare_shingles, "digest binary, first_id long, hashes array<long>, rare array<long>")
                 .dropDuplicates(["digest"]).checkpoint())

    shared = sets.select("digest", F.explode("rare").alias("shingle"))
    centres = shared.groupBy("shingle").agg(F.min("digest").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = shared.join(centres, "shingle")
    stars = shared.select(F.col("digest").alias("a"), F.col("centre").alias("b")).where("a != b").distinct()
    families = smallest_reachable(stars).select(F.col("node").alias("digest"), F.col("root").alias("family"))
    members = sets.drop("rare").join(families, "digest").checkpoint()
    members, links = _spread_large_families(members, shared, percent, family_rows)

    def join_family(rows: pd.DataFrame) -> pd.DataFrame:
        root = Region([np.asarray(h) for h in rows["hashes"]], percent, rows["known"].to_numpy()).join()
        return pd.DataFrame({"a": rows["digest"], "b": rows["digest"].to_numpy()[root]})

    joined = members.groupBy("family").applyInPandas(join_family, "a binary, b binary")
    if links is None:
        roots = joined.select(F.col("a").alias("digest"), F.col("b").alias("root"))
    else:
        roots = smallest_reachable(joined.union(links)).select(F.col("node").alias("digest"), "root")
    named = roots.join(classes.select("digest", "first_id"), "digest").checkpoint()
    components = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = named.join(components, "root").select("digest", "component_id")
    answers = (classes.select("digest", "first_id").join(moved, "digest", "left")
                      .select("digest", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint())
    return known.select("doc_id", "n_shingles", "digest").join(answers, "digest", "left").select(
        "doc_id", "n_shingles", "digest", F.coalesce("component_id", "doc_id").alias("component_id"))
