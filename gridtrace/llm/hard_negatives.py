"""Hard negatives for retrieval training, found by exact search in lists shared by clusters of anchors.

An anchor's positives are its most similar rows with the same label.  For every
positive, the hard negatives are the rows of other labels that score just below
it: at most as high as the positive, and at least a given share of its score.

Rows are divided into cells around a few directions and packed into shards.
Anchors of a cell travel in blocks.  Where a block meets a shard, the shard's rows
are sorted once by the highest score that any anchor of the block could reach
with them, from the angle between the row and the block's centre.  Every anchor
walks that list and stops where the bound certifies that nothing better follows.
A block first searches its own cell; what it finds there decides which other
cells, and how much of their lists, can still matter.

Components are whole numbers, ``floor(scale * x)``, so scores are exact.

Defined results: rows without an id, label or vector, or with a NULL or
non-finite component take no part; of rows that repeat an id, the one with the
smallest label and vector counts; missing components of shorter vectors are 0; ties go to the
smaller id; a positive with a negative score has no negatives; extra columns are ignored.
A score that does not fit a 64-bit number is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.session import ensure_checkpoint_dir

SHARD_ROWS = 8_192
BLOCK_ROWS = 1_024
MAX_CELLS = 256
SAMPLE_ROWS = 16_384  # rows that the directions of the cells are fitted on; every row is searched
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
SLACK = 1e-6  # more than rounding can take from a bound


def _matrix(rows: pd.Series) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _as_wide(*parts: np.ndarray) -> list[np.ndarray]:
    width = max(part.shape[1] for part in parts)
    return [np.pad(part, [(0, 0), (0, width - part.shape[1])]) for part in parts]


def _directions(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 (zero vectors stay zero) and the lengths before."""
    scale = np.abs(points).max(axis=1, initial=0)[:, None]  # so that squares of large components stay finite
    lengths = np.linalg.norm(points / np.where(scale > 0, scale, 1), axis=1)[:, None] * scale
    return points / np.where(lengths > 0, lengths, 1), lengths[:, 0]


def _angles(directions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centres.T, -1, 1))


def fit_cells(points: np.ndarray, n_cells: int, rounds: int = 8) -> np.ndarray:
    """Directions of ``n_cells`` cells by spherical k-means."""
    directions = _directions(points)[0]
    centres = directions[np.linspace(0, len(points) - 1, n_cells).astype(int)]
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(1)
        sums = np.stack([directions[nearest == i].sum(0) for i in range(n_cells)])
        centres = np.where(np.abs(sums).sum(1)[:, None] > 0, _directions(sums)[0], centres)
    return centres


def _scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where they hold every sum, else in Python integers."""
    top = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    if top < 1 << 53:
        return one @ other.T
    whole = np.frompyfunc(int, 1, 1)
    found = whole(one) @ whole(other).T
    if found.size and max(abs(found.max()), abs(found.min())) > HIGHEST:
        raise OverflowError("an inner product does not fit a 64-bit number")
    return found


def walk_list(walkers: pd.DataFrame, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray,
              same_label: bool, k: int) -> pd.DataFrame:
    """Per walker its ``k`` best rows of a shard between ``low`` and ``high``.

    A walker is an anchor with a band of scores; ``anchors`` holds their vectors row by row.
    """
    anchors, points = _as_wide(anchors, points)
    directions, lengths = _directions(anchors)
    centre = _directions(directions.sum(0, keepdims=True))[0]
    row_directions, row_lengths = _directions(points)
    closest = np.maximum(_angles(row_directions, centre)[:, 0] - _angles(directions, centre).max(), 0)
    reach = row_lengths * (np.cos(closest) + SLACK)
    order = np.argsort(-reach, kind="stable")
    own, tags, own_labels, low, high = (walkers[c].to_numpy() for c in ("vec_id", "tag", "label", "low", "high"))
    _, first, member = np.unique(own, return_index=True, return_inverse=True)
    least = low.astype(object if points.dtype == object else np.float64)
    best = pd.DataFrame({"walker": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
    active, at, step = np.arange(len(walkers)), 0, 64
    while at < len(order):
        limit = lengths[active] * reach[order[at]]
        active = active[limit + SLACK * np.abs(limit) + 1 >= least[active]]
        if not len(active):
            break
        part = order[at:at + step]
        here = np.unique(member[active])
        scores = _scores(anchors[first[here]], points[part])[np.searchsorted(here, member[active])]
        fits = ((scores >= low[active][:, None]) & (scores <= high[active][:, None]) & (scores >= least[active][:, None])
                & ((labels[part] == own_labels[active][:, None]) == same_label) & (ids[part] != own[active][:, None]))
        who, what = np.nonzero(fits)
        if len(who):
            found = pd.DataFrame({"walker": active[who], "vec_id": ids[part][what], "score": scores[who, what].astype(np.int64)})
            best = pd.concat([best, found]).sort_values(["walker", "score", "vec_id"], ascending=[True, False, True])
            best = best[best.groupby("walker").cumcount() < k]
            last = best.groupby("walker")["score"].agg(["size", "last"])
            last = last[last["size"] == k]["last"]
            least[last.index] = last
        at, step = at + step, min(2 * step, 4096)
    who = best["walker"].to_numpy()
    return pd.DataFrame({"anchor_id": own[who], "tag": tags[who], "vec_id": best["vec_id"].to_numpy(), "score": best["score"].to_numpy()})


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, v``: one labelled vector of whole numbers per id."""
    scaled = lambda x: x.cast("double") * F.lit(float(scale))
    # Doubles of 2**52 and more have no fraction.
    whole = F.transform("embedding", lambda x: F.when(F.abs(scaled(x)) < float(1 << 52), F.floor(scaled(x)).cast("double"))
                                                .otherwise(scaled(x)))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
                   .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("v")).alias("row"))
                   .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


class SharedLists:
    """Labelled vectors in cells and shards, ready to be searched by blocks of anchors."""

    def __init__(self, rows: DataFrame, is_anchor: Column, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS):
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
        n_rows = rows.count()
        n_cells = min(MAX_CELLS, max(1, n_rows // shard_rows))
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(SAMPLE_ROWS, 64 * n_cells)).select("v").toPandas()
        centres = fit_cells(_matrix(sample["v"]), n_cells) if len(sample) else np.zeros((1, 1))

        @F.pandas_udf("int")
        def cell_of(v: pd.Series) -> pd.Series:
            points, middles = _as_wide(_matrix(v), centres)
            return pd.Series((_directions(points)[0] @ middles.T).argmax(1))

        placed = rows.withColumn("cell", cell_of("v")).checkpoint()
        sizes = {row["cell"]: row for row in placed.groupBy("cell").agg(
            F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).collect()}  # at most MAX_CELLS rows
        n_parts = lambda column, most: [max(1, -(-sizes[i][column] // most)) if i in sizes else 1 for i in range(n_cells)]
        shards, blocks = n_parts("rows", shard_rows), n_parts("anchors", block_rows)

        def numbered(parts: list[int]) -> Column:
            """The cell's first number plus a part by hash."""
            firsts = np.r_[0, np.cumsum(parts)[:-1]].tolist()
            pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cell"))
            return (pick(firsts) + F.pmod(F.xxhash64("vec_id"), pick(parts))).cast("int")

        def pack(group: pd.DataFrame) -> pd.DataFrame:
            points = _matrix(group["v"])
            directions, lengths = _directions(points)
            centre = _as_wide(directions, centres[group["cell"].iloc[:1]])
            return pd.DataFrame({
                "shard": group["shard"].iloc[:1], "cell": group["cell"].iloc[:1], "ids": [group["vec_id"].to_numpy().tobytes()],
                "labels": [group["label"].to_numpy().tobytes()], "points": [_small(points)],
                "spread": [_angles(*centre).max()], "longest": [lengths.max()]})

        self.shards = placed.withColumn("shard", numbered(shards)).groupBy("shard").applyInPandas(
            pack, "shard int, cell int, ids binary, labels binary, points binary, spread double, longest double").checkpoint()
        self.anchors = placed.where(is_anchor).withColumn("block", numbered(blocks))
        self._centres = centres
        self._ends = np.cumsum(shards)
        self._cells = self.shards.groupBy("cell").agg(F.max("spread").alias("spread"), F.max("longest").alias("longest")).toPandas()

    def best(self, walkers: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``anchor_id, tag, rank, vec_id, score``: per walker the ``k`` best rows between its ``low`` and ``high``.

        ``walkers`` has the columns of ``anchors`` plus ``tag, low, high``.
        """
        near = self._search(walkers, same_label, k, home=True).checkpoint()
        full = near.groupBy("anchor_id", "tag").agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
        raised = (walkers.join(full.select(F.col("anchor_id").alias("vec_id"), "tag", "kth"), ["vec_id", "tag"], "left")
                         .withColumn("low", F.greatest("low", "kth")))
        far = self._search(raised, same_label, k, home=False)
        order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
        return near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def _search(self, walkers: DataFrame, same_label: bool, k: int, home: bool) -> DataFrame:
        """Send every block to the shards of its own cell, or to those of all other cells that it can gain from."""
        centres, ends, cells = self._centres, self._ends, self._cells
        kept = ["vec_id", "tag", "label", "low", "high"]

        def block(group: pd.DataFrame) -> pd.DataFrame:
            anchors, own = _matrix(group["v"]), int(group["cell"].iloc[0])
            visits = [own]
            if not home:
                points, middles = _as_wide(anchors, centres[cells["cell"]])
                directions, lengths = _directions(points)
                closest = np.maximum(_angles(directions, middles) - cells["spread"].to_numpy(), 0)
                reach = lengths[:, None] * cells["longest"].to_numpy() * (np.cos(closest) + SLACK)
                worth = (reach + SLACK * np.abs(reach) + 1 >= group["low"].to_numpy()[:, None]).any(0)
                visits = [int(c) for c in cells["cell"][worth] if c != own]
            shards = [s for c in visits for s in range(ends[c - 1] if c else 0, ends[c])]
            return pd.DataFrame({"shards": [shards], "anchors": [_small(anchors)],
                                 "walkers": [group[kept].to_numpy(np.int64).tobytes()]})

        def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    band = pd.DataFrame(np.frombuffer(row.walkers, np.int64).reshape(-1, len(kept)), columns=kept)
                    ids, labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
                    yield walk_list(band, _large(row.anchors, len(band)), ids, labels, _large(row.points, len(ids)), same_label, k)

        blocks = walkers.groupBy("block").applyInPandas(block, "shards array<int>, anchors binary, walkers binary")
        return (blocks.withColumn("shard", F.explode("shards")).drop("shards")
                      .join(self.shards.select("shard", "ids", "labels", "points"), "shard")
                      .mapInPandas(walk, "anchor_id long, tag long, vec_id long, score long"))


def _small(points: np.ndarray) -> bytes:
    """A matrix as bytes: its item size, then its values in the shorter float type that holds them all."""
    short = np.abs(points).max(initial=0) < 1 << 24
    return (b"4" if short else b"8") + points.astype(np.float32 if short else np.float64).tobytes()


def _large(data: bytes, n_rows: int) -> np.ndarray:
    values = np.frombuffer(data, np.float32 if data[:1] == b"4" else np.float64, offset=1)
    return values.astype(np.float64).reshape(n_rows, -1)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                   at_least_percent: int = 80, scale: int = 256, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vec_id, label, embedding``."""
    lists = SharedLists(whole_vectors(vectors, scale), is_anchor, shard_rows)
    open_band = {"tag": F.lit(0).cast("long"), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)}
    positives = lists.best(lists.anchors.withColumns(open_band), same_label=True, k=n_positives).where(F.col("score") >= 0)
    # The smallest whole score that reaches the share; score = 100 * hundreds + rest keeps the product in range.
    floor = F.expr(f"{at_least_percent} * (score div 100) + ({at_least_percent} * (score % 100) + 99) div 100")
    bands = positives.select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("tag"), floor.alias("low"), F.col("score").alias("high"))
    bands = bands.checkpoint()
    found = lists.best(lists.anchors.join(bands, "vec_id"), same_label=False, k=n_negatives)
    scores = bands.select(F.col("vec_id").alias("anchor_id"), "tag", F.col("high").alias("positive_score"))
    return found.join(scores, ["anchor_id", "tag"]).select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
