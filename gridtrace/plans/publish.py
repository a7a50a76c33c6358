"""Publishing a finished build under fixed names, all at once.

Each build is written to a folder of its own.  It becomes the published one when
a single empty file appears in ``published/``, whose name holds a number and the
build: readers take the file with the highest number.  Creating one file either
happens or not, on any file system, so nobody sees half of a switch, and a build
that stops early is never named.  Older builds stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.plans.warehouse import Warehouse, build_tables
from gridtrace.sources.bronze import Bronze

# Published name -> table of the build, and how readers see it.
VIEWS = {"stg_runs": "silver_runs", "stg_turns": "silver_turns"}
TABLES = {"kpi_run": "run_kpis", "kpi_typologie": "scenario_variant_kpis",
          "distance_glissante": "rolling_gold_distance", "modeles_llm": "model_registry"}


def _published(spark: SparkSession, root: str) -> tuple:
    """The file system and folder of the switch files, and their names in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/published")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, sorted(names)


def current_build(spark: SparkSession, root: str) -> str | None:
    """Name of the published build, or None before the first."""
    names = _published(spark, root)[2]
    return names[-1].split("-")[1] if names else None


def publish(spark: SparkSession, bronze: Bronze, root: str) -> str:
    """Write a new build beside the published one, then switch to it; returns its name."""
    build = uuid.uuid4().hex
    build_tables(bronze, Warehouse(spark, f"{root}/builds/{build}"))
    files, folder, names = _published(spark, root)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    switch = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{build}")
    files.create(switch, False).close()
    return build


def open_published(spark: SparkSession, root: str) -> str:
    """Make the published build readable by name in this session's catalog; returns the schema that holds the names.

    All names of a schema show one build, also after a later switch; call again to see the next.
    """
    build = current_build(spark, root)
    if build is None:
        raise LookupError(f"nothing is published under {root}")
    schema, wh = f"build_{build}", Warehouse(spark, f"{root}/builds/{build}")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, table in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} USING parquet LOCATION '{wh.path(table)}'")
    for name, table in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.{name} AS SELECT * FROM parquet.`{wh.path(table)}`")
    return schema


def published_names(spark: SparkSession, schema: str) -> DataFrame:
    """Every published name with its kind and number of rows, read by that name."""
    parts = []
    for name in [*VIEWS, *TABLES]:
        kind = "view" if spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "table"
        parts.append(spark.table(f"{schema}.{name}").agg(F.count("*").alias("n_lignes")).select(
            F.lit(name).alias("nom"), F.lit(kind).alias("genre"), "n_lignes"))
    listing = parts[0]
    for part in parts[1:]:
        listing = listing.unionByName(part)
    return listing
