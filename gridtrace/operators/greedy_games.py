"""The greedy player on every map: the baseline that other players are measured against.

A game is a loop over state (position, gold left), so each map travels as one
row of small arrays and its games are played where that row is.  The games come
out as nested results, the form in which all games are landed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.functions.columns import ENEMY, GOLD, MOVES, PLAYER, VOID
from gridtrace.operators.grid import unique_cells
from gridtrace.operators.paths import map_path_facts
from gridtrace.sources.schemas import RESULT_STRUCT

OBJECTIVES = ["premier", "tout"]
MAX_TURNS = 40
STEPS = {name: (dr, dc) for name, dr, dc in MOVES}

Cell = tuple[int, int]


def towards(position: Cell, target: Cell) -> str | None:
    """The greedy move: along the longer way, vertical on ties; None at the target."""
    down, right = target[0] - position[0], target[1] - position[1]
    if down == right == 0:
        return None
    if abs(down) >= abs(right):
        return "BAS" if down > 0 else "HAUT"
    return "DROITE" if right > 0 else "GAUCHE"


def play(start: Cell, free: set[Cell], golds: Sequence[Cell], objective: str, max_turns: int = MAX_TURNS) -> dict:
    """One game; ``free`` holds the cells that may be entered.  Returns the fields of a nested result."""
    position, left, history, won = start, set(golds), [], False
    apart = lambda gold: abs(gold[0] - position[0]) + abs(gold[1] - position[1])
    while not won and len(history) < max_turns:
        before = position
        direction = towards(before, min(left, key=lambda gold: (apart(gold), gold))) if left else None
        if direction:
            target = before[0] + STEPS[direction][0], before[1] + STEPS[direction][1]
            position = target if target in free else before
        found = position in left
        left.discard(position)
        won = found and (objective == "premier" or not left)
        history.append({"tour": len(history) + 1, "direction": direction, "raison": None, "latence_ms": 0,
                        "bouge": position != before, "pos_avant": list(before), "pos_apres": list(position), "or_ramasse": found,
                        "distance_or": min(map(apart, left), default=None), "ors_restants": len(left)})
    moves = [turn["direction"] for turn in history if turn["direction"]]
    return {"success": won, "turns": len(history), "moves": moves, "ors_ramasses": len(golds) - len(left),
            "invalides": len(history) - len(moves), "duree_ms": 0, "latence_moyenne_ms": 0, "historique": history}


def greedy_games(cells: DataFrame, series: str, max_turns: int = MAX_TURNS) -> DataFrame:
    """Nested results of one game per objective on every map with exactly one player, with ``map_id`` and the optimum.

    ``series`` names this set of games: the same name gives the same run ids, so a
    repeated task changes nothing, and a new name gives new ones.
    """
    on_map = F.col("r").between(0, F.col("taille") - 1) & F.col("c").between(0, F.col("taille") - 1)
    number = F.col("r") * F.col("taille") + F.col("c")
    listed = lambda *kinds: F.collect_list(F.when(F.col("entity").isin(*kinds), number))
    maps = (unique_cells(cells).where(on_map).groupBy("map_id", "taille")
            .agg(F.max("typologie").alias("typologie"), F.max("seed").alias("seed"), listed(PLAYER).alias("_players"), listed(VOID, PLAYER, GOLD).alias("_free"), listed(GOLD).alias("_golds"),
                 F.count_if(F.col("entity") == ENEMY).cast("int").alias("n_ennemis"))
            .where(F.size("_players") == 1)
            .withColumn("objectif", F.explode(F.array(*map(F.lit, OBJECTIVES)))))

    def played(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for games in batches:
            results = []
            for size, start, free, golds, objective in zip(games["taille"], games["_players"], games["_free"], games["_golds"], games["objectif"]):
                (position,), free, golds = ([divmod(int(cell), int(size)) for cell in own] for own in (start, free, golds))
                results.append(play(position, set(free), golds, objective, max_turns))
            yield games[["map_id", "objectif"]].assign(resultat=results)

    results = maps.select("map_id", "objectif", "taille", "_players", "_free", "_golds").mapInPandas(
        played, f"map_id long, objectif string, resultat {RESULT_STRUCT.simpleString()}")
    optimum = map_path_facts(cells.sparkSession, cells).select("map_id", "premier", "tout", F.col("n_or_accessible").cast("int"))
    facts = maps.select("map_id", "objectif", "typologie", "seed", F.col("taille").alias("taille_carte"),
                        F.size("_golds").alias("n_or_initial"), "n_ennemis")
    return (facts.join(results, ["map_id", "objectif"]).join(optimum, "map_id", "left")
                 .withColumn("run_id", F.md5(F.concat_ws(":", F.lit(series), "map_id", "objectif")))
                 .withColumn("pas_optimaux", F.when(F.col("objectif") == "premier", F.col("premier")).otherwise(F.col("tout")))
                 .withColumns({"horodatage": F.current_timestamp(), "cerveau": F.lit("greedy"), "modele": F.lit(None).cast("string"),
                               "rayon_vision": F.lit(None).cast("int"), "max_turns": F.lit(max_turns)})
                 .drop("premier", "tout"))


def game_summary(results: DataFrame) -> DataFrame:
    """One row per game: how it ended and the directions tried."""
    return results.select("map_id", "objectif", "run_id", "resultat.success", "resultat.turns", "resultat.ors_ramasses",
                          "resultat.invalides", F.col("resultat.moves").alias("coups"))
