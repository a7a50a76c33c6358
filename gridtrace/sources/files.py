"""Input files from outside: the model referential as CSV, and map layouts as number grids.

What cannot be read as stated goes to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtrace.functions.columns import ENEMY, GOLD, PLAYER, VOID
from gridtrace.session import ensure_checkpoint_dir
from gridtrace.sources.schemas import REGISTRY_SCHEMA

_BROKEN = "_broken"


def read_registry_csv(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """The model referential from a CSV file with a header; columns are found by name.

    Empty fields are NULL, quoted or not.  Records with a missing or extra
    field, or with a value that does not fit its column's type, are appended to the
    ``quarantine`` folder as they stand in the file.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "columnPruning": False, "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": _BROKEN}
    named = spark.read.options(**{**options, "mode": "FAILFAST"}).csv(path).columns
    types = {f.name: f.dataType for f in REGISTRY_SCHEMA.fields}
    if sorted(named) != sorted(types):
        raise ValueError(f"expected the columns {', '.join(types)}, found {', '.join(named)}")
    typed = T.StructType([T.StructField(name, types[name]) for name in named] + [T.StructField(_BROKEN, T.StringType())])
    ensure_checkpoint_dir(spark)
    records = spark.read.schema(typed).options(**options).csv(path).checkpoint()  # Spark can't ask a file for broken records alone
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in typed.fields]).simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(_BROKEN, as_text, {"escape": '"', "columnNameOfCorruptRecord": _BROKEN})
    reason = F.when(parsed[_BROKEN].isNotNull(), "wrong number of fields").otherwise("a value does not fit its type")
    (records.where(F.col(_BROKEN).isNotNull()).select(F.col(_BROKEN).alias("record"), reason.alias("reason"))
            .write.mode("append").parquet(quarantine))
    text = lambda f: F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name)
    return records.where(F.col(_BROKEN).isNull()).select(*[text(f).alias(f.name) for f in REGISTRY_SCHEMA.fields])


def load_layouts(layouts: DataFrame, quarantine: str) -> DataFrame:
    """Cells of map layouts given as ``map_id, grille`` (rows from top to bottom, codes from left to right).

    A layout without rows, that is not square, or that holds a missing or unknown
    code gives no cells; it is appended to the ``quarantine`` folder.
    """
    n = F.size("grille")
    reason = (F.when(F.coalesce(n, F.lit(0)) <= 0, "no rows")
               .when(F.exists("grille", lambda row: F.coalesce(F.size(row) != n, F.lit(True))), "not square")
               .when(F.exists(F.flatten("grille"), lambda code: ~F.coalesce(code.isin(VOID, PLAYER, ENEMY, GOLD), F.lit(False))),
                     "missing or unknown code"))
    judged = layouts.select("map_id", "grille", reason.alias("reason"))
    judged.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine)
    rows = judged.where(F.col("reason").isNull()).select("map_id", n.alias("taille"), F.posexplode("grille").alias("r", "row"))
    return rows.select("map_id", "taille", "r", F.posexplode("row").alias("c", "entity"))
