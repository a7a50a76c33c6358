"""Bronze readers and the append-only bronze sink.

Every reader applies the fixed schema of its table, so files of all contract
versions are reconciled by column name and missing late columns read as NULL
(``mergeSchema`` would fail on an INT/BIGINT drift and silently drop late
columns without it).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.sources.schemas import (
    CELL_SCHEMA, REGISTRY_SCHEMA, RESPONSE_SCHEMA, RESULT_SCHEMA, RUN_SCHEMA, TURN_SCHEMA,
)

TABLE_SCHEMAS = {
    "game_runs": RUN_SCHEMA,
    "game_turns": TURN_SCHEMA,
    "map_cells": CELL_SCHEMA,
    "llm_responses": RESPONSE_SCHEMA,
    "run_results": RESULT_SCHEMA,
    "model_registry": REGISTRY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (file or folder of files)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class Bronze:
    """Lazy handles on the input tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.data_dir, name), name)
        return self._cache[name]

    @property
    def runs(self) -> DataFrame:
        return self.table("game_runs")

    @property
    def turns(self) -> DataFrame:
        return self.table("game_turns")

    @property
    def cells(self) -> DataFrame:
        return self.table("map_cells")

    @property
    def responses(self) -> DataFrame:
        return self.table("llm_responses")

    @property
    def results(self) -> DataFrame:
        return self.table("run_results")

    @property
    def registry(self) -> DataFrame:
        return self.table("model_registry")


def append_bronze(df: DataFrame, folder: str) -> None:
    """Append rows to a bronze folder; earlier files are never rewritten.

    Files are partitioned by contract version so a reader can prune versions,
    and each call adds new files rather than one file per run.
    """
    df.write.mode("append").partitionBy("schema_version").parquet(folder)


def read_bronze_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a bronze folder written by :func:`append_bronze` with the fixed schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(folder)
    return df.select(*[F.col(f.name) for f in schema.fields])
