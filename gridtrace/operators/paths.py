"""Walking distances on the grid: BFS, reachable gold, optimal tours, coach moves.

A step goes up, down, left or right onto a cell that lies inside the map, has a
row and is not an enemy.  Maps are small and many, so cells and sources are
shuffled once by ``map_id`` and each map's search ends in the task that holds
it; a task runs many maps one after another.  The search works on arrays, for
all sources of a map together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace.functions.columns import ENEMY, GOLD, PLAYER
from gridtrace.operators.grid import moves_array, players, unique_cells

# Array entries (sources x cells) that one search holds; further sources of a map follow in turn.
SEARCH_ENTRIES = 1 << 20
_ROW = 1 << 32  # a cell's number is r * _ROW + c


def search_map(own: np.ndarray, passable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source index, cell number and fewest steps of everything the sources ``own`` reach on one map."""
    cells = np.union1d(own, passable)
    n = len(cells)
    is_open = np.isin(cells, passable)
    # Index of each cell's neighbours; n stands for none.
    neighbours = []
    for step in (-_ROW, _ROW, -1, 1):
        at = np.searchsorted(cells, cells + step)
        neighbours.append(np.where(cells[np.minimum(at, n - 1)] == cells + step, at, n))
    found = []
    block = max(1, SEARCH_ENTRIES // (n + 1))
    for first in range(0, len(own), block):
        sources = own[first:first + block]
        distance = np.full((len(sources), n), -1)
        distance[np.arange(len(sources)), np.searchsorted(cells, sources)] = 0
        frontier = np.zeros((len(sources), n + 1), bool)
        frontier[:, :n] = distance == 0
        steps = 0
        while frontier.any():
            steps += 1
            reached = reduce(np.logical_or, (frontier[:, side] for side in neighbours))
            frontier[:, :n] = reached & is_open & (distance < 0)
            distance[frontier[:, :n]] = steps
        source, cell = np.nonzero(distance >= 0)
        found.append((source + first, cells[cell], distance[source, cell]))
    return tuple(np.concatenate(x) for x in zip(*found))


def bfs(cells: DataFrame, sources: DataFrame, source_key: list[str], wanted: Column | None = None) -> DataFrame:
    """Fewest steps from each source to every reachable cell of its map.

    ``sources`` has ``map_id``, ``r``, ``c`` and the ``source_key`` columns that
    tell sources of one map apart.  Returns ``source_key + [map_id, r, c,
    distance]``, the source itself included with distance 0.  With ``wanted``, a
    condition on the cell's row, only such cells are returned.
    """
    keys = [*source_key, "map_id"]
    inside = F.col("r").between(0, F.col("taille") - 1) & F.col("c").between(0, F.col("taille") - 1)
    passable = (unique_cells(cells).where((F.col("entity") != ENEMY) & inside & F.col("map_id").isNotNull())
                .select("map_id", "r", "c", (F.lit(True) if wanted is None else wanted).alias("wanted")))
    starts = sources.select(*keys, "r", "c").where(F.col("r").isNotNull() & F.col("c").isNotNull()).distinct()

    def search(start: pd.DataFrame, open_cells: pd.DataFrame) -> pd.DataFrame:
        own, around = (f["r"].to_numpy(np.int64) * _ROW + f["c"].to_numpy(np.int64) for f in (start, open_cells))
        if not len(own):
            return pd.DataFrame(columns=[*keys, "r", "c", "distance"])
        source, cell, distance = search_map(own, around)
        kept = ~np.isin(cell, around[~open_cells["wanted"].to_numpy(bool)])
        row = (cell[kept] + _ROW // 2) // _ROW
        return start[keys].iloc[source[kept]].assign(r=row, c=cell[kept] - row * _ROW, distance=distance[kept])

    schema = T.StructType([*starts.schema.fields, T.StructField("distance", T.IntegerType())])
    # A fixed number of partitions: few bytes mean much work here, so small partitions must not be merged.
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_map = lambda df: df.repartition(parts, "map_id").groupBy("map_id")
    return per_map(starts).cogroup(per_map(passable)).applyInPandas(search, schema)


def player_bfs(cells: DataFrame) -> DataFrame:
    """Distances from each map's player (first player cell in row-major order)."""
    sources = players(cells).select("map_id", F.col("player_r").alias("r"), F.col("player_c").alias("c"))
    return bfs(cells, sources, [])


def reachable_gold(cells: DataFrame, distances: DataFrame) -> DataFrame:
    """Per map with a player: gold cells, and gold cells with a BFS distance."""
    uc = unique_cells(cells)
    golds = uc.where(F.col("entity") == GOLD).select("map_id", "r", "c")
    reached = golds.join(distances.select("map_id", "r", "c"), ["map_id", "r", "c"], "left_semi") \
                   .groupBy("map_id").agg(F.count(F.lit(1)).alias("n_or_accessible"))
    n_gold = golds.groupBy("map_id").agg(F.count(F.lit(1)).alias("n_or"))
    return (players(uc).select("map_id")
            .join(n_gold, "map_id", "left").join(reached, "map_id", "left")
            .select("map_id", F.coalesce(F.col("n_or"), F.lit(0)).alias("n_or"),
                    F.coalesce(F.col("n_or_accessible"), F.lit(0)).alias("n_or_accessible")))


def map_profile(cells: DataFrame, reachable: DataFrame) -> DataFrame:
    """Size, entity counts and well-formedness flags per map."""
    uc = unique_cells(cells)
    counts = uc.groupBy("map_id").agg(
        F.max("taille").alias("taille"), F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("entity") == PLAYER).alias("n_joueurs"),
        F.count_if(F.col("entity") == GOLD).alias("n_or"),
        F.count_if(F.col("entity") == ENEMY).alias("n_ennemis"))
    joined = counts.join(reachable.select("map_id", "n_or_accessible"), "map_id", "left") \
                   .withColumn("n_or_accessible", F.coalesce(F.col("n_or_accessible"), F.lit(0)))
    return joined.select(
        "map_id", "taille", "n_cells", "n_joueurs", "n_or", "n_ennemis", "n_or_accessible",
        (F.col("n_joueurs") == 1).alias("un_joueur"), (F.col("n_or") >= 1).alias("or_present"),
        ((F.col("n_joueurs") == 1) & (F.col("n_or_accessible") == F.col("n_or"))).alias("tout_accessible"),
        (F.col("n_cells") == F.col("taille") * F.col("taille")).alias("complete"))


def _indexed_golds(cells: DataFrame) -> DataFrame:
    """Gold cells numbered 0..n-1 in row-major order per map."""
    golds = unique_cells(cells).where(F.col("entity") == GOLD).select("map_id", "r", "c")
    per_map = golds.groupBy("map_id").agg(F.sort_array(F.collect_list(F.struct("r", "c"))).alias("_g"))
    return per_map.select("map_id", F.posexplode("_g").alias("idx", "_cell")).select(
        "map_id", "idx", F.col("_cell.r").alias("r"), F.col("_cell.c").alias("c"))


def gold_distances(cells: DataFrame) -> DataFrame:
    """Fewest steps from every cell to the nearest gold of its map; cells that reach none are absent."""
    on_map = F.col("r").between(0, F.col("taille") - 1) & F.col("c").between(0, F.col("taille") - 1)
    golds = _indexed_golds(cells.where(on_map)).withColumnRenamed("idx", "_gold")
    return bfs(cells, golds, ["_gold"]).groupBy("map_id", "r", "c").agg(F.min("distance").alias("distance"))


def _tour(legs: np.ndarray, limit: float, width: int | None) -> tuple[float, bool]:
    """Shortest open tour from the last row of ``legs`` through all columns, and whether states were cut.

    States are (visited gold as bits, last gold); each keeps its least cost.
    States that cannot end within ``limit`` are dropped, since every gold cell
    left costs at least the cheapest way into it.
    """
    n = legs.shape[1]
    cheapest = np.where(np.arange(n + 1)[:, None] == np.arange(n), np.inf, legs).min(0)
    bit = 1 << np.arange(n, dtype=np.int64)
    visited, last, cost, cut = bit, np.arange(n), legs[n], False
    rest = cheapest.sum() - cheapest
    for _ in range(n - 1):
        steps = []
        for gold in range(n):
            able = np.flatnonzero((visited & bit[gold]) == 0)
            total, left = cost[able] + legs[last[able], gold], rest[able] - cheapest[gold]
            kept = total + left <= limit
            steps.append((visited[able[kept]] | bit[gold], np.full(kept.sum(), gold), total[kept], left[kept]))
        visited, last, cost, rest = (np.concatenate(x) for x in zip(*steps))
        order = np.lexsort((cost, last, visited))
        order = order[np.r_[True, (np.diff(visited[order]) != 0) | (np.diff(last[order]) != 0)][:len(order)]]
        if width is not None and len(order) > width:
            order, cut = order[np.argsort((cost + rest)[order], kind="stable")[:width]], True
        visited, last, cost, rest = visited[order], last[order], cost[order], rest[order]
    return cost.min(), cut


def shortest_tour(legs: np.ndarray) -> int:
    """Fewest steps from a start (last row) through all gold cells (columns), in any order.

    A narrow search finds a good tour; the full search then only keeps what could beat it.
    """
    if legs.shape[1] > 62:
        raise ValueError(f"a map with {legs.shape[1]} gold cells has more than a tour search can tell apart (62)")
    found, cut = _tour(legs, np.inf, 1_000)
    return int(_tour(legs, found, None)[0] if cut else found)


def map_path_facts(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Gold counts, reachable gold and optimal steps per map with a player, from one BFS.

    ``premier`` is the smallest BFS distance to a gold cell, ``tout`` the
    shortest open tour player -> all gold.  Both are 0 without gold; ``tout`` is
    NULL when any gold is unreachable.  A map's tour is searched in one task
    from the distances between its gold cells.
    """
    uc = unique_cells(cells)
    p = players(uc).select("map_id", "player_r", "player_c")
    golds = _indexed_golds(uc)
    n_gold = golds.groupBy("map_id").agg(F.count(F.lit(1)).alias("n_or"))

    # The player is source -1; every gold cell is a source too.
    sources = (p.select("map_id", F.lit(-1).alias("src"), F.col("player_r").alias("r"),
                        F.col("player_c").alias("c"))
               .unionByName(golds.select("map_id", F.col("idx").alias("src"), "r", "c")))
    dist = bfs(uc, sources, ["src"], wanted=F.col("entity") == GOLD)
    # Leg lengths between sources and gold cells.
    legs = dist.join(golds.withColumnRenamed("idx", "dst"), ["map_id", "r", "c"], "inner") \
               .select("map_id", "src", "dst", "distance").join(n_gold, "map_id")

    def search(map_legs: pd.DataFrame) -> pd.DataFrame:
        n, start = int(map_legs["n_or"].iloc[0]), map_legs[map_legs["src"] == -1]
        tour = None
        if len(start) == n:
            lengths = np.full((n + 1, n), np.inf)
            lengths[map_legs["src"], map_legs["dst"]] = map_legs["distance"]
            tour = shortest_tour(lengths)
        return pd.DataFrame({"map_id": map_legs["map_id"].iloc[:1], "n_or_accessible": len(start),
                             "premier": start["distance"].min() if len(start) else None, "tout": tour}).astype(
                                 {"premier": "Int32", "tout": "Int32"})

    found = legs.groupBy("map_id").applyInPandas(search, "map_id long, n_or_accessible long, premier int, tout int")
    out = (p.select("map_id").join(n_gold, "map_id", "left").join(found, "map_id", "left")
           .withColumn("n_or", F.coalesce(F.col("n_or"), F.lit(0)).cast("long"))
           .withColumn("n_or_accessible", F.coalesce(F.col("n_or_accessible"), F.lit(0)).cast("long")))
    return out.select("map_id", "n_or", "n_or_accessible",
                      *[F.when(F.col("n_or") == 0, F.lit(0)).otherwise(F.col(c)).cast("int").alias(c) for c in ("premier", "tout")])


def optimal_steps(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Optimal steps per map with a player, for the first gold and for all gold."""
    return map_path_facts(spark, cells).select("map_id", "n_or", "premier", "tout")


def coach_moves(cells: DataFrame) -> DataFrame:
    """For every cell, the step whose neighbour is closest to the map's first gold.

    The target is the first gold cell in row-major order of the map as given.
    Ties go to the smallest direction name (BAS, DROITE, GAUCHE, HAUT); NULL
    when no neighbour has a distance.
    """
    uc = unique_cells(cells)
    target = (uc.where(F.col("entity") == GOLD).groupBy("map_id")
              .agg(F.min(F.struct("r", "c")).alias("_t"))
              .select("map_id", F.col("_t.r").alias("r"), F.col("_t.c").alias("c")))
    dist = bfs(uc, target, [])
    neighbours = (uc.join(target.select("map_id"), "map_id", "left_semi")
                  .select("map_id", "r", "c", "taille", F.explode(moves_array()).alias("_m"))
                  .select("map_id", "r", "c", "taille", F.col("_m.direction").alias("direction"),
                          (F.col("r") + F.col("_m.dr")).alias("nr"), (F.col("c") + F.col("_m.dc")).alias("nc")))
    inside = ((F.col("nr") >= 0) & (F.col("nr") < F.col("taille"))
              & (F.col("nc") >= 0) & (F.col("nc") < F.col("taille")))
    lookup = dist.select("map_id", F.col("r").alias("nr"), F.col("c").alias("nc"), "distance")
    scored = neighbours.where(inside).join(lookup, ["map_id", "nr", "nc"], "left")
    best = scored.groupBy("map_id", "r", "c").agg(
        F.min(F.when(F.col("distance").isNotNull(), F.struct("distance", "direction"))).alias("_b"))
    return (uc.join(target.select("map_id"), "map_id", "left_semi").select("map_id", "r", "c")
            .join(best, ["map_id", "r", "c"], "left")
            .select("map_id", "r", "c", F.col("_b.direction").alias("direction"),
                    F.col("_b.distance").cast("int").alias("distance_cible")))
