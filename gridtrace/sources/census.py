"""Bronze census and record-contract conformance, before silver is built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.sources.schemas import RUN_REQUIRED, TURN_REQUIRED

REQUIRED_COLUMNS = {"game_runs": RUN_REQUIRED, "game_turns": TURN_REQUIRED}


def runs_version_census(runs: DataFrame) -> DataFrame:
    """Rows and non-NULL counts of each late run column, per contract version."""
    return runs.groupBy("schema_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("n_or_accessible").alias("n_or_accessible_non_null"),
        F.count("iteration").alias("iteration_non_null"),
        F.count("memoire").alias("memoire_non_null"))


def turns_version_census(turns: DataFrame) -> DataFrame:
    """Rows and non-NULL reasons per contract version (an empty reason counts)."""
    return turns.groupBy("schema_version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("raison").alias("raison_non_null"))


def null_counts(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """One row per required column: rows of the table and rows where it is NULL.

    All counts come from a single aggregation pass; ``stack`` turns the one
    wide row into one row per column.
    """
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required])
    pairs = ", ".join(f"'{c}', _null_{c}" for c in required)
    return wide.selectExpr(
        f"'{table}' AS table_name", "_n AS n_rows",
        f"stack({len(required)}, {pairs}) AS (column_name, n_null)"
    ).select("table_name", "column_name", F.col("n_rows").cast("long"),
             F.col("n_null").cast("long"))


def any_required_null(required: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])


def split_conformance(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows meeting the record contract, rows with a NULL required column)."""
    bad = any_required_null(REQUIRED_COLUMNS[table])
    return df.where(~bad), df.where(bad)


def conformance_counts(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Per (table, required column): rows as landed and rows where it is NULL."""
    return (null_counts(runs, "game_runs", RUN_REQUIRED)
            .unionByName(null_counts(turns, "game_turns", TURN_REQUIRED)))


def write_quarantine(runs: DataFrame, turns: DataFrame, folder: str) -> None:
    """Write bronze rows breaking the record contract to ``folder/<table>``."""
    for table, df in (("game_runs", runs), ("game_turns", turns)):
        _, bad = split_conformance(df, table)
        bad.write.mode("overwrite").parquet(f"{folder}/{table}")


# Reference SQL (DuckDB dialect) over the bronze tables.
RUNS_VERSION_CENSUS_SQL = """
SELECT schema_version, count(*) AS n_rows, count(n_or_accessible) AS n_or_accessible_non_null,
       count(iteration) AS iteration_non_null, count(memoire) AS memoire_non_null
FROM game_runs GROUP BY schema_version
"""

TURNS_VERSION_CENSUS_SQL = """
SELECT schema_version, count(*) AS n_rows, count(raison) AS raison_non_null
FROM game_turns GROUP BY schema_version
"""

BRONZE_CONFORMANCE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'game_runs' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM game_runs" for c in RUN_REQUIRED]
    + [f"SELECT 'game_turns' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
       f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM game_turns" for c in TURN_REQUIRED])
