"""The trie of conversation prefixes, with totals over every subtree.

Conversations that start alike share the nodes of their common turns.  A node is
known by a 128-bit hash of its turns, so the trie is built by grouping rows, and
one very long conversation is spread over tasks in blocks of turns.

Totals over subtrees come from a centroid decomposition of the parent edges.  The
centroid of a component is its deepest node that holds more than half of its
turns.  The total below the centroid is added to every node on the path from it
to the component's top; then the centroid is taken out, and what is left falls into
components of at most half the size.  Components with more nodes than one task
should hold are split by joins, one round for all of them; the rest is finished
in tasks that take many small components each.

Defined results: turns are ordered by ``turn`` (NULL first), equal turn numbers
by a hash of role and text; a NULL role or text counts as empty; rows without a
conversation id take no part; without conversations there are no nodes; extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.sizing import broadcast_if_small
from gridtrace.session import ensure_checkpoint_dir

BLOCK_BITS = 10  # turn numbers are worked on in blocks of 1,024
TASK_NODES = 200_000
KEY = ["a", "b"]  # the two halves of a node's hash
_BEFORE = (Window.unboundedPreceding, -1)


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``position`` (from 1), ``block`` and the conversation's ``length``.

    Rows are numbered inside blocks of turn numbers; one row per block carries the count before it.
    """
    turn = F.col("turn").cast("long")
    turns = turns.withColumn("block", F.coalesce(F.shiftright(turn, BLOCK_BITS), F.lit(-(1 << 62))))
    whole = Window.partitionBy("conv_id")
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv_id", "block", F.sum("n").over(whole).alias("length"),
                         F.coalesce(F.sum("n").over(whole.orderBy("block").rowsBetween(*_BEFORE)), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), *ties))
    return (turns.withColumn("position", here).join(sizes, ["conv_id", "block"])
                 .withColumn("position", F.col("before") + F.col("position")).drop("before"))


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, length, bytes, a, b, up_a, up_b`` per turn: the node it reaches and the node before."""
    content = (F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.octet_length(content[1]).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), *content).alias("a"), F.xxhash64(F.lit(2), *content).alias("b"))
    placed = number_turns(hashed, *KEY).select(
        "conv_id", "block", "length", "bytes", F.col("position").alias("depth"),
        *[F.xxhash64("position", k).alias(k) for k in KEY]).checkpoint()
    # A prefix is the exclusive or of its placed turns, so blocks can be summed up apart.
    blocks = placed.groupBy("conv_id", "block").agg(*[F.bit_xor(k).alias(k) for k in KEY])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_BEFORE)
    carried = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"carry_{k}") for k in KEY])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    reached = placed.withColumns({f"to_{k}": F.bit_xor(k).over(so_far) for k in KEY}).join(carried, ["conv_id", "block"])
    node = {k: F.col(f"carry_{k}").bitwiseXOR(F.col(f"to_{k}")) for k in KEY}
    return reached.select("conv_id", "depth", "length", "bytes", *[node[k].alias(k) for k in KEY],
                          *[node[k].bitwiseXOR(F.col(k)).alias(f"up_{k}") for k in KEY])


def list_digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the digest of each node's ascending, comma-joined ids, read as a sorted stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, None
        for batch in batches:
            a, b, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("a", "b", "conv_id"))
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)])
            done = []
            for start, end in zip(starts, np.r_[starts[1:], len(a)]):
                listed = ",".join(map(str, ids[start:end])).encode()
                if open_key == (a[start], b[start]):
                    state.update(b"," + listed)
                    continue
                if state:
                    done.append((*open_key, state.hexdigest()))
                open_key, state = (a[start], b[start]), hashlib.sha256(listed)
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(*open_key, state.hexdigest())])

    return (ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
                .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["a", "b", "ends_sha256"])


def roll_up(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree totals of ``values`` (one row per node) in a forest, by centroid decomposition.

    ``parent`` of a top is the top itself.  ``weight`` counts at least one for every node and everything below it.
    """
    parent, weight, totals = parent.copy(), weight.copy(), np.zeros_like(values)
    top, alive, own = _follow(parent), np.arange(len(parent)), np.arange(len(parent))
    while len(alive):
        path = alive[2 * weight[alive] > weight[top[alive]]]
        path = path[np.lexsort((depth[path], top[path]))]
        deepest = path[np.r_[top[path][1:] != top[path][:-1], True]]
        centroid = np.full(len(parent), -1)
        centroid[top[deepest]] = deepest
        cut = centroid[top]
        # Every node finds the first stop above it: its top, its centroid or a child of the centroid.
        stop = (parent == own) | (cut == own) | (parent == cut)
        reached = _follow(np.where(stop, own, parent))
        below = alive[(reached[alive] == cut[alive]) | (parent[reached[alive]] == cut[alive])]
        total = np.zeros_like(values)
        np.add.at(total, cut[below], values[below])
        totals[path] += total[cut[path]]
        above = path[path != cut[path]]
        weight[above] -= weight[cut[above]]
        freed = below[below != cut[below]]
        tops = np.unique(reached[freed])
        top[freed] = reached[freed]
        parent[tops] = tops
        gone = np.zeros(len(parent), bool)
        gone[deepest] = True
        parent[deepest] = deepest
        alive = alive[~gone[alive]]
    return totals


def _follow(up: np.ndarray) -> np.ndarray:
    """The last node that each node reaches, in steps that double."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


def _same(one: tuple[str, str], other: tuple[str, str]) -> Column:
    return (F.col(one[0]) == F.col(other[0])) & (F.col(one[1]) == F.col(other[1]))


def split_components(tree: DataFrame, steps: DataFrame, values: list[str], task_nodes: int) -> DataFrame:
    """Take centroids out of components with more than ``task_nodes`` nodes until none is left.

    ``tree`` has the component's top in ``top_a, top_b`` (NULL once a node is taken out) and totals so far in
    ``sum_<value>``; ``steps`` tells which node a conversation reaches at each depth.
    """
    top = ["top_a", "top_b"]
    while True:
        large = (tree.where(F.col("top_a").isNotNull()).groupBy(*top).agg(F.count("*").alias("n"), F.max("weight").alias("all"))
                     .where(F.col("n") > task_nodes).drop("n").checkpoint())
        if large.isEmpty():
            return tree
        place = F.struct("depth", *KEY, "weight")
        centroids = (tree.join(broadcast_if_small(large), top).where(2 * F.col("weight") > F.col("all"))
                         .groupBy(*top, "all").agg(F.max(place).alias("c"))
                         .select(*top, "all", F.col("c.a").alias("c_a"), F.col("c.b").alias("c_b"),
                                 F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight")).checkpoint())
        # One turn further than the centroid, every node below it lies under one of the centroid's children.
        child = steps.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("a").alias("k_a"), F.col("b").alias("k_b"),
                             F.col("up_a").alias("k_up_a"), F.col("up_b").alias("k_up_b"))
        seen = tree.join(broadcast_if_small(centroids), top, "left").join(child, ["conv_id", "c_depth"], "left")
        taken = F.coalesce(_same(("a", "b"), ("c_a", "c_b")), F.lit(False))
        below = F.coalesce((F.col("depth") > F.col("c_depth")) & _same(("k_up_a", "k_up_b"), ("c_a", "c_b")), F.lit(False))
        seen = seen.withColumns({"taken": taken, "below": below}).drop("k_up_a", "k_up_b").checkpoint()
        totals = seen.where(F.col("taken") | F.col("below")).groupBy(*top).agg(*[F.sum(v).alias(f"add_{v}") for v in values])
        on_path = F.coalesce(2 * F.col("weight") > F.col("all"), F.lit(False))
        moved = {t: F.when(F.col("taken"), F.lit(None)).when(F.col("below"), F.col(f"k_{t[-1]}")).otherwise(F.col(t)) for t in top}
        tree = seen.join(broadcast_if_small(totals), top, "left").withColumns({
            **{f"sum_{v}": F.col(f"sum_{v}") + F.when(on_path, F.col(f"add_{v}")).otherwise(0) for v in values},
            "weight": F.col("weight") - F.when(on_path & ~F.col("taken"), F.col("c_weight")).otherwise(0),
            **moved}).select(*tree.columns).checkpoint()


def subtree_totals(tree: DataFrame, steps: DataFrame, values: list[str], task_nodes: int = TASK_NODES) -> DataFrame:
    """Replace ``values`` by their totals over each node's subtree."""
    kept = [c for c in tree.columns if c not in (*values, "weight")]
    start = {"top_a": F.lit(0).cast("long"), "top_b": F.lit(0).cast("long"), **{f"sum_{v}": F.lit(0).cast("long") for v in values}}
    parts = split_components(tree.withColumns(start), steps, values, task_nodes)
    n_bins = max(1, -(-tree.count() // task_nodes))
    sums = [f"sum_{v}" for v in values]

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        keys = pd.MultiIndex.from_arrays([group["a"], group["b"]])
        above = keys.get_indexer(pd.MultiIndex.from_arrays([group["up_a"], group["up_b"]]))
        is_top = (group["a"] == group["top_a"]) & (group["b"] == group["top_b"])
        parent = np.where(is_top, np.arange(len(group)), above)
        total = roll_up(parent, group["depth"].to_numpy(), group["weight"].to_numpy(), group[values].to_numpy(np.int64))
        return group[kept].assign(**{v: group[f"sum_{v}"] + total[:, i] for i, v in enumerate(values)})

    schema = ", ".join(f"{c} long" for c in [*kept, *values])
    open_parts = parts.where(F.col("top_a").isNotNull())
    done = parts.where(F.col("top_a").isNull()).select(*kept, *[F.col(s).alias(v) for s, v in zip(sums, values)])
    local = (open_parts.withColumn("bin", F.pmod(F.xxhash64("top_a", "top_b"), F.lit(n_bins)))
                       .groupBy("bin").applyInPandas(finish, schema))
    return local.unionByName(done)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per node of the trie over ``conv_id, turn, role, text``.

    ``conversations`` may name ids without any turn; they belong to the root.  A node is named by its smallest
    member and its depth.  ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` childless nodes of its
    subtree; ``saved_tokens`` is what its subtree saves when shared turns are processed once, in bytes;
    ``ends_sha256`` is the digest of the members that end there.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    steps = prefixes(turns).checkpoint()
    zero = F.lit(0).cast("long")
    root = {k: zero for k in ("a", "b", "up_a", "up_b", "depth", "bytes")}
    roots = steps.where(F.col("depth") == 1).withColumns(root)
    if conversations is not None:
        known = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        idle = known.join(roots, "conv_id", "left_anti").withColumns({**root, "length": zero}).checkpoint()
        roots = roots.unionByName(idle)
    members = steps.unionByName(roots)
    nodes = members.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).checkpoint()
    children = nodes.where(F.col("depth") > 0).groupBy("up_a", "up_b").agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    tree = (nodes.join(children.withColumnsRenamed({"up_a": "a", "up_b": "b"}), KEY, "left").join(parents, ["up_a", "up_b"])
                 .withColumn("n_children", F.coalesce("n_children", zero))
                 .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
                 .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")).drop("bytes").checkpoint())
    summed = subtree_totals(tree, steps, ["n_leaves", "saved_tokens"], task_nodes)
    ends = steps.where(F.col("depth") == F.col("length"))
    if conversations is not None:
        ends = ends.unionByName(idle)
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return summed.join(list_digests(ends), KEY, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
