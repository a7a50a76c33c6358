"""Whole batch build: bronze -> silver -> gold tables, declared checks, report datasets.

Silver and gold are written as parquet tables (overwrite, so a rerun on the
same bronze gives the same tables).  Later steps read the written tables
back, which cuts the lineage and lets every consumer share one computation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtrace.functions.ordered import long_key_blocks, with_bucket
from gridtrace.operators import gold, quality, report, silver
from gridtrace.sources.bronze import Bronze


@dataclass
class Warehouse:
    """Locations of the tables of one warehouse folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def build_tables(bronze: Bronze, wh: Warehouse) -> None:
    """Write silver runs and turns, then gold tables computed from them."""
    wh.write(silver.silver_runs(bronze.runs), "silver_runs")
    wh.write(silver.silver_turns(bronze.turns), "silver_turns")
    runs = wh.read("silver_runs")
    turns = with_bucket(wh.read("silver_turns"), "tour")
    wh.write(gold.run_kpis(runs, turns), "run_kpis")
    wh.write(gold.rolling_gold_distance(runs, turns, long_key_blocks(bronze.turns, "run_id", "tour")), "rolling_gold_distance")
    wh.write(gold.scenario_variant_kpis(wh.read("run_kpis"), bronze.registry),
             "scenario_variant_kpis")
    wh.write(bronze.registry, "model_registry")


def check_results(wh: Warehouse) -> DataFrame:
    """Run the declared checks over the written tables."""
    models = quality.models_from_tables(
        wh.read("silver_runs"), wh.read("silver_turns"),
        wh.read("run_kpis"), wh.read("scenario_variant_kpis"), wh.read("rolling_gold_distance"),
        wh.read("model_registry"))
    return quality.run_checks(models)


def warehouse_build(spark: SparkSession, bronze: Bronze, root: str) -> DataFrame:
    """Build silver and gold, write the check results, return the scenario KPI table.

    A failing check is recorded in the ``checks`` table; it does not change the
    returned rows.
    """
    wh = Warehouse(spark, root)
    build_tables(bronze, wh)
    wh.write(check_results(wh), "checks")
    return wh.read("scenario_variant_kpis").select(*gold.SCENARIO_COLUMNS)


def benchmark_report_build(spark: SparkSession, bronze: Bronze, root: str) -> DataFrame:
    """Report datasets from gold; stops with an error listing failed checks.

    Returns the sixteen-column KPI table that closes the report, sorted by
    typologie then variante.
    """
    wh = Warehouse(spark, root)
    build_tables(bronze, wh)
    results = check_results(wh)
    wh.write(results, "checks")
    quality.raise_on_failures(wh.read("checks"))
    scenario = wh.read("scenario_variant_kpis")
    wh.write(report.gold_run_count(wh.read("run_kpis")), "report_run_count")
    wh.write(report.tradeoff_by_variant(scenario), "report_tradeoff")
    wh.write(report.convergence_curve(wh.read("rolling_gold_distance")), "report_convergence")
    wh.write(report.scenario_bars(scenario), "report_bars")
    wh.write(report.report_sections(spark, scenario), "report_sections")
    wh.write(report.full_kpi_table(scenario), "report_kpi_table")
    return wh.read("report_kpi_table").orderBy("typologie", "variante")
