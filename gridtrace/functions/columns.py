"""Column expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four moves of the game and their (row, column) offsets.
MOVES = [("HAUT", -1, 0), ("BAS", 1, 0), ("GAUCHE", 0, -1), ("DROITE", 0, 1)]
DIRECTIONS = [name for name, _, _ in MOVES]

# Entity codes of a map cell.
VOID, PLAYER, ENEMY, GOLD = 0, 1, 2, 3

# Accepted values of the declared checks.
BRAINS = ["greedy", "llm_local", "cursor", "openai", "ollama"]
TYPOLOGIES = ["degage", "ennemi_chemin", "leurre", "aleatoire", "initiale", "defi"]

# Brain of the local models compared by the progression jobs.
LOCAL_BRAIN = "ollama"
# Model value given to runs of algorithmic brains.
NO_MODEL = "aucun"
# Typology whose map is drawn at random and matched by seed.
RANDOM_TYPOLOGY = "aleatoire"


def variant_key(cerveau: str = "cerveau", rayon: str = "rayon_vision", modele: str = "modele") -> Column:
    """``cerveau[_r<rayon>][_<modele>]``; a NULL part drops its segment."""
    return F.concat_ws(
        "",
        F.col(cerveau),
        F.concat(F.lit("_r"), F.col(rayon).cast("string")),
        F.concat(F.lit("_"), F.col(modele)),
    )


def move_offsets(direction: Column) -> tuple[Column, Column]:
    """(Δrow, Δcol) of a direction column; NULL for anything else."""
    dr = (F.when(direction == "HAUT", -1).when(direction == "BAS", 1)
           .when(direction.isin("GAUCHE", "DROITE"), 0))
    dc = (F.when(direction == "GAUCHE", -1).when(direction == "DROITE", 1)
           .when(direction.isin("HAUT", "BAS"), 0))
    return dr.cast("int"), dc.cast("int")


def greedy_direction(delta_row: Column, delta_col: Column) -> Column:
    """Greedy move toward a target at (Δrow, Δcol); vertical wins ties; NULL at (0, 0)."""
    return (F.when(delta_row.isNull() | delta_col.isNull(), F.lit(None))
             .when((delta_row == 0) & (delta_col == 0), F.lit(None))
             .when(F.abs(delta_row) >= F.abs(delta_col),
                   F.when(delta_row > 0, F.lit("BAS")).otherwise(F.lit("HAUT")))
             .otherwise(F.when(delta_col > 0, F.lit("DROITE")).otherwise(F.lit("GAUCHE")))
             .cast("string"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")


def as_int01(flag: Column) -> Column:
    """Boolean as 1/0 (NULL stays NULL) for rates."""
    return flag.cast("int")


def position_text(row: Column, col: Column) -> Column:
    """``(row,col)`` without spaces."""
    return F.concat(F.lit("("), row.cast("string"), F.lit(","), col.cast("string"), F.lit(")"))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
