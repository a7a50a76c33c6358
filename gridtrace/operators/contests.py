"""Agent variants compared on the maps that both played, under the same rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.functions.columns import RANDOM_TYPOLOGY

TRIAL = ["typologie", "map_seed", "objectif", "max_turns"]


def trial_results(silver_runs: DataFrame) -> DataFrame:
    """Gold found, gold on the maps, turns and runs of every variant in every trial with gold.

    A trial is one map with one objective and turn budget.  Random maps are told
    apart by seed; their runs without a seed belong to no trial.
    """
    is_random = F.col("typologie") == RANDOM_TYPOLOGY
    return (silver_runs.where(~is_random | F.col("seed").isNotNull())
                       .withColumn("map_seed", F.when(is_random, F.col("seed")).otherwise(0))
                       .groupBy(*TRIAL, "variante")
                       .agg(F.sum("ors_ramasses").alias("found"), F.sum("n_or_initial").alias("gold"),
                            F.sum("turns").alias("turns"), F.count("*").alias("runs"))
                       .where(F.col("gold") > 0))


def _compared(top: str, bottom: str) -> Column:
    """-1, 0 or 1 as a's fraction is smaller than, equal to or greater than b's, without rounding."""
    whole = lambda side, name: F.col(f"{side}.{name}").cast("decimal(19,0)")
    return F.signum(whole("a", top) * whole("b", bottom) - whole("b", top) * whole("a", bottom)).cast("int")


def head_to_head(silver_runs: DataFrame) -> DataFrame:
    """Wins, losses, ties and mean share of gold of every two variants over the trials they share.

    The greater share of gold wins a trial, then fewer turns.  Runs are reduced
    to one row per variant and trial first, so a trial's pairs are bounded by the number of variants.
    """
    results = trial_results(silver_runs).select(*TRIAL, F.struct("variante", "found", "gold", "turns", "runs").alias("a"))
    pairs = results.join(results.withColumnRenamed("a", "b"), TRIAL).where(F.col("a.variante") < F.col("b.variante"))
    share, slower = _compared("found", "gold"), _compared("turns", "runs")
    outcome = F.when(share != 0, share).otherwise(-slower)
    ratio = lambda side: F.avg(F.col(f"{side}.found") / F.col(f"{side}.gold"))
    return (pairs.withColumn("outcome", outcome)
                 .groupBy(F.col("a.variante").alias("variante_a"), F.col("b.variante").alias("variante_b"))
                 .agg(F.count("*").alias("n_epreuves"), F.count_if(F.col("outcome") > 0).alias("victoires_a"),
                      F.count_if(F.col("outcome") < 0).alias("victoires_b"), F.count_if(F.col("outcome") == 0).alias("egalites"),
                      ratio("a").alias("taux_or_a"), ratio("b").alias("taux_or_b")))


def fit_strengths(first: np.ndarray, second: np.ndarray, points: np.ndarray, points_against: np.ndarray, n: int) -> np.ndarray:
    """Log strengths that make the points most likely, by Newton's method; they add up to 0 within each linked group.

    ``first`` and ``second`` number the two players of each pairing.  Every pairing
    has points on both sides, so the likelihood has one finite maximum per group.
    """
    def likelihood(strength: np.ndarray) -> float:
        lead = strength[first] - strength[second]
        return -(points * np.logaddexp(0, -lead) + points_against * np.logaddexp(0, lead)).sum()

    strength = np.zeros(n)
    while True:
        chance = 1 / (1 + np.exp(strength[second] - strength[first]))
        missing = points * (1 - chance) - points_against * chance
        slope = np.bincount(first, missing, n) - np.bincount(second, missing, n)
        weight = (points + points_against) * chance * (1 - chance)
        curve = np.diag(np.bincount(first, weight, n) + np.bincount(second, weight, n))
        np.add.at(curve, (first, second), -weight)
        np.add.at(curve, (second, first), -weight)
        # The least-squares solution keeps every group's sum at 0.
        step = np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
        while np.abs(step).max() > 1e-10 and likelihood(strength + step) < likelihood(strength):
            step = step / 2
        strength = strength + step
        if np.abs(step).max() <= 1e-10:
            return strength


def linked_groups(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """Per player, the smallest number among all players it is linked with."""
    group = np.arange(n)
    while True:
        smallest = group.copy()
        np.minimum.at(smallest, first, group[second])
        np.minimum.at(smallest, second, group[first])
        smallest = smallest[smallest]
        if (smallest == group).all():
            return group
        group = smallest


def variant_strength(results: DataFrame) -> DataFrame:
    """One strength per variant from all head-to-head results; a beats b with chance force_a / (force_a + force_b).

    A tie counts half for each side, and each pairing adds half a point to both.
    Strengths are comparable within a ``groupe`` of variants linked by results,
    where their geometric mean is 1.  The fit sees one row per pair of variants,
    whatever the number of games behind it, so one task holds it.
    """
    def fitted(pairs: pd.DataFrame) -> pd.DataFrame:
        names = sorted({*pairs["variante_a"], *pairs["variante_b"]})
        number = {name: i for i, name in enumerate(names)}
        first, second = (pairs[side].map(number).to_numpy() for side in ("variante_a", "variante_b"))
        points, against = ((pairs[won] + pairs["egalites"] / 2 + 0.5).to_numpy() for won in ("victoires_a", "victoires_b"))
        strength, group = fit_strengths(first, second, points, against, len(names)), linked_groups(first, second, len(names))
        return pd.DataFrame({"variante": names, "groupe": [names[i] for i in group],
                             "n_adversaires": np.bincount(np.r_[first, second], minlength=len(names)), "force": np.exp(strength)})

    wins = results.select("variante_a", "variante_b", "victoires_a", "victoires_b", "egalites")
    return wins.groupBy().applyInPandas(fitted, "variante string, groupe string, n_adversaires long, force double")
