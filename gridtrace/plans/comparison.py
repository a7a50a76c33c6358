"""Composite jobs that write their datasets as tables and return the headline one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtrace.functions.ordered import long_key_blocks
from gridtrace.operators import local_models, memory, paths, silver
from gridtrace.plans.warehouse import Warehouse
from gridtrace.sources.bronze import Bronze


def local_model_comparison(spark: SparkSession, bronze: Bronze, root: str) -> DataFrame:
    """Local-model comparison: ranking, progress curves, progression, trajectories, key turns.

    Every dataset is computed over the same local-brain run rows as landed and
    written as its own table; the ranking is returned.
    """
    wh = Warehouse(spark, root)
    runs, turns = bronze.runs, bronze.turns
    wh.write(local_models.reference_run_set(runs), "reference_run_set")
    reference = wh.read("reference_run_set")
    silver_turns = silver.silver_turns_bucketed(turns)
    local_ids = local_models.local_runs(runs).select("run_id").distinct()
    wh.write(local_models.model_ranking(runs, reference), "model_ranking")
    wh.write(local_models.gold_progress_by_turn(reference, turns, long_key_blocks(turns, "run_id", "tour")), "gold_progress_by_turn")
    wh.write(local_models.progression_by_iteration(runs, turns), "progression_by_iteration")
    wh.write(local_models.run_trajectories(silver_turns.join(local_ids, "run_id", "left_semi")),
             "run_trajectories")
    wh.write(local_models.key_turns(local_models.last_iteration_runs(runs), silver_turns), "key_turns")
    wh.write(local_models.population_summary(runs, turns), "population_summary")
    return wh.read("model_ranking")


def challenge_memory_build(spark: SparkSession, bronze: Bronze, root: str) -> DataFrame:
    """Experience memory and help level of every (model, scenario) pair, from bronze.

    Winning paths and per-cell hints are written as tables so the next game of
    each pair can read them; the memory table is returned.
    """
    wh = Warehouse(spark, root)
    runs, turns, cells = bronze.runs, bronze.turns, bronze.cells
    wh.write(memory.help_level(runs), "help_level")
    wh.write(memory.best_win(runs, turns), "best_win")
    best = wh.read("best_win")
    wh.write(memory.winning_path(best, turns), "winning_path")
    wh.write(memory.winning_sequence(best, turns), "winning_sequence")
    wh.write(paths.coach_moves(memory.layout_cells(cells)), "layout_coach_moves")
    levels = wh.read("help_level")
    wh.write(memory.turn_hints(levels, cells, wh.read("layout_coach_moves"), wh.read("winning_path")),
             "turn_hints")
    wh.write(memory.experience_memory(levels, memory.iterative_history(runs),
                                      memory.visited_cells(runs, turns), wh.read("winning_sequence")),
             "experience_memory")
    return wh.read("experience_memory")
