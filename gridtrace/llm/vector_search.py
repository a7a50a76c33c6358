"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are spread over shards of bounded size.  Each shard becomes a tree of
median splits whose nodes keep a tight bounding box.  A query walks a tree best
box first and stops at boxes that cannot reach its k-th best score.  Queries
travel in blocks: each block first searches one shard, and the k-th scores
found there go along to all other shards.

Components are whole numbers, ``floor(scale * x)``, so scores are exact.

Defined results: vectors that are NULL, hold NULL, non-finite or oversized
components, or have no id take no part; of rows that repeat an id the smallest
vector counts; missing components of shorter vectors are 0; ties go to the
smaller id; extra columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.session import ensure_checkpoint_dir

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 128
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: one vector of whole numbers per id."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("long"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float(1 << 50), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
                   .select("vec_id", whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v")))


def _matrix(rows: pd.Series) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row order, nodes (start, end, left child, right child; -1 for leaves) and boxes (low, high per node)."""
    order, nodes, boxes, open_nodes = np.arange(len(points)), [], [], [(0, len(points), -1, 0)]
    while open_nodes:
        start, end, parent, side = open_nodes.pop()
        here = points[order[start:end]]
        low, high = here.min(0), here.max(0)
        if parent >= 0:
            nodes[parent][2 + side] = len(nodes)
        if end - start > leaf_rows and (high > low).any():
            axis, middle = int((high - low).argmax()), (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(here[:, axis], middle)]
            open_nodes += [(start, start + middle, len(nodes), 0), (start + middle, end, len(nodes), 1)]
        nodes.append([start, end, -1, -1])
        boxes.append((low, high))
    return order, np.array(nodes, np.int64), np.array(boxes, np.int64)


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """Doubles where every sum of products stays exact in them, else Python integers."""
    top = lambda x: int(np.abs(x).max(initial=0))
    return np.float64 if top(a) * top(b) * a.shape[-1] < 1 << 53 else object


def search_tree(ids: np.ndarray, points: np.ndarray, nodes: np.ndarray, boxes: np.ndarray, query_ids: np.ndarray,
                queries: np.ndarray, at_least: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """Per query the ``k`` best rows of one tree that reach ``at_least``, as (query id, id, score)."""
    width = max(points.shape[1], queries.shape[1])
    wide = lambda x: np.pad(x, [(0, 0)] * (x.ndim - 1) + [(0, width - x.shape[-1])])
    points, boxes, queries = wide(points), wide(boxes), wide(queries)
    kind = _exact(points, queries)
    points, boxes, queries = points.astype(kind), boxes.astype(kind), queries.astype(kind)
    # The best inner product inside a box takes its high side where the query is positive, else its low side.
    reach = np.maximum(queries, 0) @ boxes[:, 1].T + np.minimum(queries, 0) @ boxes[:, 0].T
    for query_id, query, bounds, least in zip(query_ids, queries, reach, at_least):
        best: list[tuple[int, int]] = []
        front = [(-bounds[0], 0)]
        while front and -front[0][0] >= least:
            start, end, left, right = nodes[heapq.heappop(front)[1]]
            if left >= 0:
                for child in (left, right):
                    if bounds[child] >= least:
                        heapq.heappush(front, (-bounds[child], child))
                continue
            scores = points[start:end] @ query
            for i in np.flatnonzero(scores >= least):
                if ids[start + i] != query_id:
                    entry = (int(scores[i]), -int(ids[start + i]))
                    heapq.heappush(best, entry) if len(best) < k else heapq.heappushpop(best, entry)
            if len(best) == k:
                least = max(least, best[0][0])
        yield from ((int(query_id), -negated, score) for score, negated in best)


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, shard_rows: int = SHARD_ROWS,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds, its ``k`` best other rows."""
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, scale)
    n_shards = max(1, -(-vectors.count() // shard_rows))
    n_blocks = max(1, -(-vectors.where(is_query).count() // block_rows))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        points = _matrix(rows["v"])
        order, nodes, boxes = build_tree(points)
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "ids": [rows["vec_id"].to_numpy()[order].tobytes()],
                             "points": [points[order].tobytes()], "nodes": [nodes.tobytes()], "boxes": [boxes.tobytes()]})

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "query_ids": [rows["vec_id"].to_numpy().tobytes()],
                             "queries": [_matrix(rows["v"]).tobytes()]})

    trees = whole.withColumn("shard", part(n_shards)).groupBy("shard").applyInPandas(
        tree, "shard int, ids binary, points binary, nodes binary, boxes binary").checkpoint()
    blocks = whole.where(is_query).withColumn("block", part(n_blocks)).groupBy("block").applyInPandas(
        block, "block int, query_ids binary, queries binary").checkpoint()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda value, *shape: np.frombuffer(value, np.int64).reshape(shape)
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids, nodes = read(row.ids, -1), read(row.query_ids, -1), read(row.nodes, -1, 4)
                least = np.full(len(query_ids), -np.inf)
                if row.known is not None:
                    known = dict(np.frombuffer(row.known, np.int64).reshape(-1, 2))
                    least = np.array([known.get(q, -np.inf) for q in query_ids])
                yield pd.DataFrame(search_tree(
                    ids, read(row.points, len(ids), -1), nodes, read(row.boxes, len(nodes), 2, -1), query_ids,
                    read(row.queries, len(query_ids), -1), least, k), columns=["query_id", "vec_id", "score"])

    home = F.pmod("block", F.lit(n_shards))
    first = (blocks.withColumns({"shard": home, "known": F.lit(None).cast("binary")}).join(trees, "shard")
                   .mapInPandas(search, FOUND).checkpoint())

    def bounds(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "known": [rows[["query_id", "score"]].to_numpy(np.int64).tobytes()]})

    full = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") == k)
    known = (full.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int"))
                 .groupBy("block").applyInPandas(bounds, "block int, known binary"))
    shards = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: s != home)
    others = (blocks.join(known, "block", "left").withColumn("shard", F.explode(shards)).join(trees, "shard")
                    .mapInPandas(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(others).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
