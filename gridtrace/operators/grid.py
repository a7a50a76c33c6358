"""Grid analytics over a cells table, for every map at once.

A map is the set of ``map_cells`` rows sharing a ``map_id``; each row is one
cell (r, c) with an entity code (0 void, 1 player, 2 enemy, 3 gold).  All
work is keyed by ``map_id`` and bounded by the cells of one map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.functions.columns import (
    ENEMY, GOLD, MOVES, PLAYER, RANDOM_TYPOLOGY, VOID, greedy_direction,
)

VISION_RADII = [1, 2, 3]

# Characters of the vision window: outside the grid or missing cell, then by entity code.
OUTSIDE_CHAR = "#"
ENTITY_CHARS = {VOID: ".", PLAYER: "J", ENEMY: "E", GOLD: "$"}
UNKNOWN_CHAR = "?"


def unique_cells(cells: DataFrame) -> DataFrame:
    """One row per (map_id, r, c); repeated rows of a cell are copies."""
    return cells.dropDuplicates(["map_id", "r", "c"])


def players(cells: DataFrame) -> DataFrame:
    """The player of each map: its first player cell in row-major order."""
    first = (cells.where(F.col("entity") == PLAYER)
             .groupBy("map_id").agg(F.min(F.struct("r", "c", "taille")).alias("_p")))
    return first.select("map_id", F.col("_p.r").alias("player_r"), F.col("_p.c").alias("player_c"),
                        F.col("_p.taille").alias("taille"))


def map_entity_positions(cells: DataFrame) -> DataFrame:
    """Player, enemy and gold cells numbered in row-major order per (map, entity)."""
    w = Window.partitionBy("map_id", "entity").orderBy("r", "c")
    return (unique_cells(cells).where(F.col("entity").isin(PLAYER, ENEMY, GOLD))
            .withColumn("rang", F.row_number().over(w))
            .select("map_id", "entity", "rang", "r", "c"))


def _sorted_distances(entity: int) -> Column:
    """Row-major list of Manhattan distances from the player to cells of ``entity``."""
    item = F.when(F.col("entity") == entity,
                  F.struct("r", "c", (F.abs(F.col("r") - F.col("player_r"))
                                      + F.abs(F.col("c") - F.col("player_c"))).alias("d")))
    return F.transform(F.sort_array(F.collect_list(item)), lambda x: x["d"])


def full_perception(cells: DataFrame) -> DataFrame:
    """Distances from the player to every gold and enemy, counts, delta to the nearest gold."""
    p = players(cells)
    joined = unique_cells(cells).join(p.drop("taille"), "map_id", "inner")
    nearest = F.min(F.when(F.col("entity") == GOLD, F.struct(
        (F.abs(F.col("r") - F.col("player_r")) + F.abs(F.col("c") - F.col("player_c"))).alias("d"),
        F.col("r"), F.col("c"))))
    agg = joined.groupBy("map_id", "player_r", "player_c").agg(
        _sorted_distances(GOLD).alias("golds_distances"),
        _sorted_distances(ENEMY).alias("ennemies_distances"),
        nearest.alias("_nearest"))
    return agg.select(
        "map_id", "player_r", "player_c",
        "golds_distances", F.size("golds_distances").alias("golds_count"),
        "ennemies_distances", F.size("ennemies_distances").alias("ennemies_count"),
        F.coalesce(F.col("_nearest.r") - F.col("player_r"), F.lit(0)).alias("delta_row"),
        F.coalesce(F.col("_nearest.c") - F.col("player_c"), F.lit(0)).alias("delta_col"))


def greedy_directions(perception: DataFrame) -> DataFrame:
    """Greedy move toward the nearest gold from each map's start position."""
    return perception.select("map_id", "delta_row", "delta_col",
                             greedy_direction(F.col("delta_row"), F.col("delta_col")).alias("direction"))


def _entity_char(entity: Column) -> Column:
    expr = F.when(entity.isNull(), F.lit(OUTSIDE_CHAR))
    for code, ch in ENTITY_CHARS.items():
        expr = expr.when(entity == code, F.lit(ch))
    return expr.otherwise(F.lit(UNKNOWN_CHAR))


def local_vision(cells: DataFrame, radii: list[int] = VISION_RADII) -> DataFrame:
    """Vision window around the player for each map and radius, one string per row.

    Window offsets are generated per (map, radius) with ``sequence``; each
    window cell is looked up by an equi-join on (map_id, r, c), and cells
    outside the grid or without a row show '#'.
    """
    uc = unique_cells(cells)
    p = players(uc)
    gold_left = uc.groupBy("map_id").agg(F.count_if(F.col("entity") == GOLD).alias("ors_restants"))
    radius_rows = p.withColumn("rayon", F.explode(F.array(*[F.lit(r) for r in radii])))
    span = F.sequence(-F.col("rayon"), F.col("rayon"))
    window = (radius_rows.withColumn("i", F.explode(span)).withColumn("j", F.explode(span))
              .withColumn("r", F.col("player_r") + F.col("i"))
              .withColumn("c", F.col("player_c") + F.col("j")))
    looked = window.join(uc.select("map_id", "r", "c", "entity"), ["map_id", "r", "c"], "left")
    inside = ((F.col("r") >= 0) & (F.col("r") < F.col("taille"))
              & (F.col("c") >= 0) & (F.col("c") < F.col("taille")))
    ch = F.when(inside, _entity_char(F.col("entity"))).otherwise(F.lit(OUTSIDE_CHAR))
    lines = (looked.withColumn("_ch", ch)
             .groupBy("map_id", "rayon", "player_r", "player_c", "i")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("j", "_ch"))),
                                           lambda x: x["_ch"]), "").alias("_line")))
    grid = lines.groupBy("map_id", "rayon", "player_r", "player_c").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "_line"))), lambda x: x["_line"])
         .alias("vision"))
    return (grid.join(gold_left, "map_id", "left")
            .select("map_id", "rayon", "player_r", "player_c", "vision",
                    F.coalesce(F.col("ors_restants"), F.lit(0)).cast("int").alias("ors_restants"),
                    F.exists("vision", lambda line: F.instr(line, "$") > 0).alias("or_en_vue")))


def moves_array() -> Column:
    return F.array(*[F.struct(F.lit(n).alias("direction"), F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                     for n, dr, dc in MOVES])


def move_legality(cells: DataFrame) -> DataFrame:
    """Every cell x four moves: target cell and whether the move is legal.

    Legal means the target is inside the grid, has a cell row, and is void or
    gold (never the player's own start cell, never an enemy).
    """
    uc = unique_cells(cells)
    moves = uc.select("map_id", "r", "c", "taille", F.explode(moves_array()).alias("_m"))
    targets = moves.select("map_id", "r", "c", "taille", F.col("_m.direction").alias("direction"),
                           (F.col("r") + F.col("_m.dr")).alias("target_r"),
                           (F.col("c") + F.col("_m.dc")).alias("target_c"))
    lookup = uc.select("map_id", F.col("r").alias("target_r"), F.col("c").alias("target_c"),
                       F.col("entity").alias("_target_entity"))
    joined = targets.join(lookup, ["map_id", "target_r", "target_c"], "left")
    inside = ((F.col("target_r") >= 0) & (F.col("target_r") < F.col("taille"))
              & (F.col("target_c") >= 0) & (F.col("target_c") < F.col("taille")))
    legal = inside & F.coalesce(F.col("_target_entity").isin(VOID, GOLD), F.lit(False))
    return joined.select("map_id", "r", "c", "direction", "target_r", "target_c",
                         legal.alias("legal"))


def random_map_generation(cells: DataFrame) -> DataFrame:
    """Reproducible random maps: one per distinct seed, with that map's size and counts.

    Cells of a size x size grid are ranked by md5(seed:r:c); the first rank
    holds the player, the next n_or gold and the next n_ennemis enemies, so no
    two entities share a cell and the same seed always gives the same map.
    """
    params = (cells.where(F.col("seed").isNotNull())
              .groupBy("seed", "map_id").agg(
                  F.max("taille").alias("size"),
                  F.count_if(F.col("entity") == GOLD).alias("n_or"),
                  F.count_if(F.col("entity") == ENEMY).alias("n_ennemis")))
    # One parameter row per seed: the map with the smallest id.
    params = params.groupBy("seed").agg(F.min(F.struct("map_id", "size", "n_or", "n_ennemis")).alias("_p"))
    params = params.select("seed", "_p.size", "_p.n_or", "_p.n_ennemis")
    grid = (params.withColumn("r", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
            .withColumn("c", F.explode(F.sequence(F.lit(0), F.col("size") - 1))))
    key = F.md5(F.concat_ws(":", F.col("seed").cast("string"), F.col("r").cast("string"),
                            F.col("c").cast("string")))
    w = Window.partitionBy("seed").orderBy(key, "r", "c")
    ranked = grid.withColumn("_rank", F.row_number().over(w))
    entity = (F.when(F.col("_rank") == 1, F.lit(PLAYER))
               .when(F.col("_rank") <= 1 + F.col("n_or"), F.lit(GOLD))
               .when(F.col("_rank") <= 1 + F.col("n_or") + F.col("n_ennemis"), F.lit(ENEMY))
               .otherwise(F.lit(VOID)))
    return ranked.select("seed", F.col("r").cast("int"), F.col("c").cast("int"),
                         entity.cast("int").alias("entity"))


def map_keys(cells: DataFrame) -> DataFrame:
    """How runs find their map: fixed layouts by typologie, random maps by seed."""
    maps = cells.groupBy("map_id", "typologie", "seed").agg(F.max("taille").alias("taille"))
    key = F.when(F.col("seed").isNull(), F.concat(F.lit("layout:"), F.col("typologie"))) \
           .otherwise(F.concat(F.lit("seed:"), F.col("seed").cast("string")))
    return maps.select("map_id", "taille", key.alias("map_key"))


def run_map_key(typologie: Column, seed: Column) -> Column:
    return F.when(typologie == RANDOM_TYPOLOGY, F.concat(F.lit("seed:"), seed.cast("string"))) \
            .otherwise(F.concat(F.lit("layout:"), typologie))


def runs_with_map(silver_runs: DataFrame, cells: DataFrame) -> DataFrame:
    """Silver runs joined with the map they were played on; unknown maps drop out."""
    keyed = silver_runs.withColumn("map_key", run_map_key(F.col("typologie"), F.col("seed")))
    return keyed.join(map_keys(cells), "map_key", "inner").drop("map_key")


# Reference SQL (DuckDB dialect) over the cells table.
_CELLS_SQL = "SELECT DISTINCT ON (map_id, r, c) * FROM map_cells ORDER BY map_id, r, c"
_PLAYERS_SQL = f"""
SELECT map_id, r AS player_r, c AS player_c FROM (
  SELECT map_id, r, c, row_number() OVER (PARTITION BY map_id ORDER BY r, c) AS rn
  FROM ({_CELLS_SQL}) u WHERE entity = 1) p
WHERE rn = 1
"""

MAP_ENTITY_POSITIONS_SQL = f"""
SELECT map_id, entity, row_number() OVER (PARTITION BY map_id, entity ORDER BY r, c)::INT AS rang, r, c
FROM ({_CELLS_SQL}) u WHERE entity IN (1, 2, 3)
"""

_FULL_PERCEPTION_BODY_SQL = f"""
SELECT p.map_id, p.player_r, p.player_c,
       coalesce(list(abs(u.r - p.player_r) + abs(u.c - p.player_c) ORDER BY u.r, u.c)
                FILTER (WHERE u.entity = 3), []) AS golds_distances,
       count(*) FILTER (WHERE u.entity = 3)::INT AS golds_count,
       coalesce(list(abs(u.r - p.player_r) + abs(u.c - p.player_c) ORDER BY u.r, u.c)
                FILTER (WHERE u.entity = 2), []) AS ennemies_distances,
       count(*) FILTER (WHERE u.entity = 2)::INT AS ennemies_count,
       coalesce(min(n.r) - p.player_r, 0) AS delta_row, coalesce(min(n.c) - p.player_c, 0) AS delta_col
FROM ({_PLAYERS_SQL}) p
JOIN ({_CELLS_SQL}) u ON u.map_id = p.map_id
LEFT JOIN (
  SELECT map_id, r, c FROM (
    SELECT u2.map_id, u2.r, u2.c,
           row_number() OVER (PARTITION BY u2.map_id ORDER BY abs(u2.r - p2.player_r) + abs(u2.c - p2.player_c),
                              u2.r, u2.c) AS rn
    FROM ({_CELLS_SQL}) u2 JOIN ({_PLAYERS_SQL}) p2 ON p2.map_id = u2.map_id WHERE u2.entity = 3) g
  WHERE rn = 1) n ON n.map_id = p.map_id
GROUP BY p.map_id, p.player_r, p.player_c
"""
FULL_PERCEPTION_SQL = _FULL_PERCEPTION_BODY_SQL

GREEDY_DIRECTION_SQL = f"""
SELECT map_id, delta_row, delta_col,
       CASE WHEN delta_row = 0 AND delta_col = 0 THEN NULL
            WHEN abs(delta_row) >= abs(delta_col) THEN CASE WHEN delta_row > 0 THEN 'BAS' ELSE 'HAUT' END
            ELSE CASE WHEN delta_col > 0 THEN 'DROITE' ELSE 'GAUCHE' END END AS direction
FROM ({_FULL_PERCEPTION_BODY_SQL}) f
"""

MOVE_LEGALITY_SQL = f"""
WITH u AS ({_CELLS_SQL}),
m(direction, dr, dc) AS (VALUES ('HAUT', -1, 0), ('BAS', 1, 0), ('GAUCHE', 0, -1), ('DROITE', 0, 1))
SELECT u.map_id, u.r, u.c, m.direction, u.r + m.dr AS target_r, u.c + m.dc AS target_c,
       coalesce(u.r + m.dr BETWEEN 0 AND u.taille - 1 AND u.c + m.dc BETWEEN 0 AND u.taille - 1
                AND t.entity IN (0, 3), false) AS legal
FROM u CROSS JOIN m
LEFT JOIN u t ON t.map_id = u.map_id AND t.r = u.r + m.dr AND t.c = u.c + m.dc
"""
