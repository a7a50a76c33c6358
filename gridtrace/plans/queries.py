"""Query catalog: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(game_runs, game_turns, map_cells, llm_responses, run_results,
model_registry).  Each function reads what it needs with the fixed schemas
and returns a lazy DataFrame; jobs that must write tables write them under
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.operators import (
     contests, episodes, forecast, gold, greedy_games, grid, latency, local_models, lost_steps as overhead,
    paths, responses, rollup, silver,
)
from gridtrace.plans import comparison, publish
from gridtrace.plans import warehouse
from gridtrace.plans.warehouse import Warehouse
from gridtrace.functions.columns import LOCAL_BRAIN
from gridtrace.functions.ordered import BUCKET, LONG, block_columns, long_key_blocks
from gridtrace.session import ensure_checkpoint_dir, fresh_dir, shared_dir
from gridtrace.sources.bronze import table_path
from gridtrace.streaming import ingest, refresh
from gridtrace.sources import census, landing
from gridtrace.sources.bronze import Bronze


def _bronze(spark: SparkSession, data_dir: str) -> Bronze:
    return Bronze(spark, data_dir)


# ---------------------------------------------------------------- silver / gold

def silver_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: latest logged row, old versions absorbed, variant key."""
    return silver.silver_runs(_bronze(spark, data_dir).runs)


def silver_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, turn) with previous distance, useless-move and blocked flags."""
    return silver.silver_turns(_bronze(spark, data_dir).turns)


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run KPIs: silver runs with turn aggregates and guarded ratios."""
    b = _bronze(spark, data_dir)
    return gold.run_kpis(silver.silver_runs(b.runs), silver.silver_turns_bucketed(b.turns))


def scenario_variant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per scenario type and agent variant, with the model referential."""
    b = _bronze(spark, data_dir)
    kpis = gold.run_kpis(silver.silver_runs(b.runs), silver.silver_turns_bucketed(b.turns))
    return gold.scenario_variant_kpis(kpis, b.registry)


def rolling_gold_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling three-turn mean distance to gold for every turn of a known run."""
    b = _bronze(spark, data_dir)
    return gold.rolling_gold_distance(*_silver(b), _long_run_blocks(b))


def _silver(b: Bronze) -> tuple[DataFrame, DataFrame]:
    return silver.silver_runs(b.runs), silver.silver_turns_bucketed(b.turns)


def _long_run_blocks(b: Bronze) -> DataFrame:
    """Turn blocks of very long runs, so that joins with their run row stay spread over tasks."""
    return long_key_blocks(b.turns, "run_id", "tour")


def _gold(b: Bronze) -> dict[str, DataFrame]:
    runs, turns = _silver(b)
    kpis = gold.run_kpis(runs, turns)
    return {"silver_runs": runs, "silver_turns": turns, "run_kpis": kpis,
            "scenario_variant_kpis": gold.scenario_variant_kpis(kpis, b.registry),
            "rolling_gold_distance": gold.rolling_gold_distance(runs, turns, _long_run_blocks(b))}


# ------------------------------------------------------------ whole builds

def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze to silver and gold tables with declared checks (tables overwritten)."""
    return warehouse.warehouse_build(spark, _bronze(spark, data_dir), fresh_dir(spark, "warehouse"))


def benchmark_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report datasets from gold, stopping when a declared check fails."""
    return warehouse.benchmark_report_build(spark, _bronze(spark, data_dir),
                                            fresh_dir(spark, "report"))


# ------------------------------------------------------------ bronze census

def runs_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-null late columns per contract version of bronze runs."""
    return census.runs_version_census(_bronze(spark, data_dir).runs)


def turns_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-null reasons per contract version of bronze turns."""
    return census.turns_version_census(_bronze(spark, data_dir).turns)


def bronze_conformance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of required columns; non-conforming rows go to quarantine."""
    b = _bronze(spark, data_dir)
    census.write_quarantine(b.runs, b.turns, fresh_dir(spark, "bronze_quarantine"))
    return census.conformance_counts(b.runs, b.turns)


def orphan_turn_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that have turns but no run row."""
    b = _bronze(spark, data_dir)
    return rollup.orphan_turn_runs(b.runs, b.turns)


# ------------------------------------------------------------ report datasets


def size_class_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality, efficiency and cost per model size class."""
    b = _bronze(spark, data_dir)
    return rollup.size_class_efficiency(_gold(b)["run_kpis"], b.registry)


# ------------------------------------------------------------ run roll-ups

def run_summary_from_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's totals rebuilt from its turns."""
    return rollup.run_summary_from_turns(silver.silver_turns_bucketed(_bronze(spark, data_dir).turns))


def run_turn_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged run totals against totals rebuilt from turns."""
    runs, turns = _silver(_bronze(spark, data_dir))
    return rollup.run_turn_consistency(runs, rollup.run_summary_from_turns(turns))


def success_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success recomputed from turns and compared with the log."""
    runs, turns = _silver(_bronze(spark, data_dir))
    return rollup.success_check(runs, turns)


def turn_budget_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs over their turn budget or with gaps in turn numbers."""
    runs, turns = _silver(_bronze(spark, data_dir))
    return rollup.turn_budget_check(runs, turns)


def turn_status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live status label of every turn."""
    b = _bronze(spark, data_dir)
    return rollup.turn_status_label(*_silver(b), _long_run_blocks(b))


def move_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last eight valid moves before every turn."""
    return rollup.move_history(silver.silver_turns_bucketed(_bronze(spark, data_dir).turns))


def brain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate, mean turns and latency per brain."""
    return rollup.brain_comparison(silver.silver_runs(_bronze(spark, data_dir).runs))


def invalid_decision_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invalid decisions per scenario type and variant."""
    runs, turns = _silver(_bronze(spark, data_dir))
    return rollup.invalid_decision_rate(runs, turns)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles per variant at a bounded rank error."""
    b = _bronze(spark, data_dir)
    return rollup.latency_quantiles_approx(*_silver(b), blocks=_long_run_blocks(b))


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and p95 latency per variant over thirty days up to each day; the daily summaries are written."""
    b = _bronze(spark, data_dir)
    wh = Warehouse(spark, fresh_dir(spark, "latency"))
    wh.write(latency.daily_latency(*_silver(b), _long_run_blocks(b)), "daily_latency")
    return latency.latency_trend(wh.read("daily_latency"))


def run_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark plan expanded into run configurations with labels."""
    return rollup.run_matrix(spark, _bronze(spark, data_dir).runs)


# ------------------------------------------------------------ local models

def local_run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every local-model run row as landed, with its lot."""
    return local_models.local_run_listing(_bronze(spark, data_dir).runs)


def reference_run_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-model runs split into batch and iterative, with the reference set."""
    return local_models.reference_run_set(_bronze(spark, data_dir).runs)


def gold_progress_by_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cumulative gold and distance per model and turn over the reference set."""
    b = _bronze(spark, data_dir)
    return local_models.gold_progress_by_turn(local_models.reference_run_set(b.runs), b.turns, _long_run_blocks(b))


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local models ranked by gold share then mean turns."""
    b = _bronze(spark, data_dir)
    return local_models.model_ranking(b.runs, local_models.reference_run_set(b.runs))


def progression_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progression of iterative local-model games per iteration."""
    b = _bronze(spark, data_dir)
    return local_models.progression_by_iteration(b.runs, b.turns)


def run_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered positions of every run."""
    return local_models.run_trajectories(silver.silver_turns_bucketed(_bronze(spark, data_dir).turns))


def last_iteration_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run of the latest iteration per local model and scenario type."""
    return local_models.last_iteration_runs(_bronze(spark, data_dir).runs)


def key_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key turns of each model's latest iterative game."""
    b = _bronze(spark, data_dir)
    return local_models.key_turns(local_models.last_iteration_runs(b.runs),
                                  silver.silver_turns_bucketed(b.turns))


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line census of local-model data."""
    b = _bronze(spark, data_dir)
    return local_models.population_summary(b.runs, b.turns)


# ------------------------------------------------------------ grid analytics

def map_entity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of player, enemies and gold on every map."""
    return grid.map_entity_positions(_bronze(spark, data_dir).cells)


def full_perception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full perception from each map's player cell."""
    return grid.full_perception(_bronze(spark, data_dir).cells)


def greedy_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy move from each map's start position."""
    return grid.greedy_directions(grid.full_perception(_bronze(spark, data_dir).cells))


def local_vision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vision windows of radius 1, 2 and 3 around each map's player."""
    return grid.local_vision(_bronze(spark, data_dir).cells)


def move_legality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legality of every move from every cell."""
    return grid.move_legality(_bronze(spark, data_dir).cells)


def random_map_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible random maps, one per seed of the cells table."""
    return grid.random_map_generation(_bronze(spark, data_dir).cells)


def bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walking distance from each map's player to every reachable cell."""
    return paths.player_bfs(_bronze(spark, data_dir).cells)


def reachable_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold cells reachable from the player, per map."""
    cells = _bronze(spark, data_dir).cells
    return paths.reachable_gold(cells, paths.player_bfs(cells))


def map_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, entity counts and well-formedness flags per map."""
    cells = _bronze(spark, data_dir).cells
    return paths.map_profile(cells, paths.reachable_gold(cells, paths.player_bfs(cells)))


def optimal_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimal steps per map to the first gold and through all gold."""
    return paths.optimal_steps(spark, _bronze(spark, data_dir).cells)


def coach_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coach step toward each map's first gold from every cell."""
    return paths.coach_moves(_bronze(spark, data_dir).cells)


# ------------------------------------------------------------ turn audits


def stuck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of turns that repeat the same blocked move."""
    return episodes.stuck_episodes(*_silver(_bronze(spark, data_dir)))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two agent variants compared on the maps both played."""
    return contests.head_to_head(silver.silver_runs(_bronze(spark, data_dir).runs))


def variant_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """All agent variants on one scale, from their head-to-head results."""
    return contests.variant_strength(head_to_head(spark, data_dir))


def lost_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps lost to invalid answers, blocked moves and detours on the way to each run's first gold."""
    b = _bronze(spark, data_dir)
    return overhead.lost_steps(*_silver(b), b.cells, _long_run_blocks(b))


def greedy_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greedy player's games on every map for both objectives; each call plays and logs new games in bronze."""
    wh = Warehouse(spark, fresh_dir(spark, "greedy_games"))
    wh.write(greedy_games.greedy_games(_bronze(spark, data_dir).cells, uuid.uuid4().hex), "results")
    results = wh.read("results")
    root = _stream_root(spark, "greedy_benchmark", table_path(data_dir, "map_cells"))
    landing.land_run_results(results, f"{root}/game_runs", f"{root}/game_turns", f"{root}/quarantine")
    return greedy_games.game_summary(results)


def early_stop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of success after ten turns for the latest fifth of all games, by a model that is kept."""
    ensure_checkpoint_dir(spark)
    games = forecast.early_games(*_silver(_bronze(spark, data_dir)))
    return forecast.early_stop_forecast(games, fresh_dir(spark, "early_stop_model"))


# ------------------------------------------------------------ experience memory


# ------------------------------------------------------------ model responses

def last_json_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last parsable flat JSON block of every response."""
    return responses.last_json_block(_bronze(spark, data_dir).responses)


def decision_parse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated decision per response; the decisions table is written too."""
    decisions = responses.decision_parse_batch(_bronze(spark, data_dir).responses)
    out = fresh_dir(spark, "decisions")
    decisions.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def latest_response_per_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final response per logged turn with its decision."""
    return responses.latest_response_per_turn(responses.decision_parse(_bronze(spark, data_dir).responses))


def response_turn_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed responses against logged turn decisions, per model."""
    b = _bronze(spark, data_dir)
    latest = responses.latest_response_per_turn(responses.decision_parse(b.responses))
    return responses.response_turn_agreement(latest, silver.silver_turns(b.turns))


def response_validity_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of responses without a valid decision, per model."""
    return responses.response_validity_by_model(responses.decision_parse(_bronze(spark, data_dir).responses))


# ------------------------------------------------------------ streaming

def _stream_root(spark: SparkSession, name: str, *sources: str) -> str:
    """A stable folder per job and input: a rerun resumes from its checkpoint."""
    digest = hashlib.sha256("|".join(sources).encode()).hexdigest()[:16]
    return shared_dir(spark, "streams", name, digest)


def runs_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze run files into a de-duplicated silver folder."""
    source = table_path(data_dir, "game_runs")
    paths = ingest.StreamPaths.under(_stream_root(spark, "runs_stream_ingest", source))
    ingest.runs_stream_ingest(spark, source, paths)
    return spark.read.schema(ingest.RUN_SCHEMA).parquet(paths.output)


def turns_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze turn files into a silver folder with one row per (run, turn)."""
    source = table_path(data_dir, "game_turns")
    paths = ingest.StreamPaths.under(_stream_root(spark, "turns_stream_ingest", source))
    ingest.turns_stream_ingest(spark, source, paths)
    return spark.read.schema(ingest.TURN_SCHEMA).parquet(paths.output)


def responses_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into validated decisions."""
    source = table_path(data_dir, "llm_responses")
    paths = ingest.StreamPaths.under(_stream_root(spark, "responses_stream_parse", source))
    ingest.responses_stream_parse(spark, source, paths)
    return spark.read.parquet(paths.output).select(*responses.DECISION_COLUMNS)


def daily_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily activity per variant, late rows included."""
    source = table_path(data_dir, "game_runs")
    root = _stream_root(spark, "daily_activity_stream", source)
    ingest.daily_activity_stream(spark, source, root)
    return ingest.daily_activity_result(spark, root)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run KPIs kept current from the run and turn streams."""
    runs_source, turns_source = table_path(data_dir, "game_runs"), table_path(data_dir, "game_turns")
    root = _stream_root(spark, "gold_incremental_refresh", runs_source, turns_source)
    refresh.gold_incremental_refresh(spark, runs_source, turns_source, root)
    return refresh.refreshed_run_kpis(spark, root)


# ------------------------------------------------------------ composite jobs and landing

def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, publish them in one step, and list the published names with their rows."""
    root = _stream_root(spark, "warehouse_publish", *(table_path(data_dir, t) for t in ("game_runs", "game_turns", "model_registry")))
    publish.publish(spark, _bronze(spark, data_dir), root)
    return publish.published_names(spark, publish.open_published(spark, root))


def local_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-model ranking plus its side datasets, written as tables."""
    return comparison.local_model_comparison(spark, _bronze(spark, data_dir),
                                             fresh_dir(spark, "local_model_comparison"))


def challenge_memory_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience memory for every (model, scenario) pair; paths and hints written."""
    return comparison.challenge_memory_build(spark, _bronze(spark, data_dir),
                                             fresh_dir(spark, "challenge_memory"))


def land_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested game results into bronze turn rows (runs and quarantine written)."""
    source = table_path(data_dir, "run_results")
    root = _stream_root(spark, "land_run_results", source)
    return landing.land_run_results(_bronze(spark, data_dir).results, f"{root}/game_runs",
                                    f"{root}/game_turns", f"{root}/quarantine")
