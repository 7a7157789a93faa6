"""Validation trials: score one-step backtests, select the incumbent or challenger, and apply the quality gate.

Backtest points have the columns ``candidate, order_text, seasonal_text, test_day, actual, predicted`` plus the
trial key columns. Duplicate points are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    when,
)

from sensorcast.functions.values import finite_or_null
from sensorcast.settings import MAX_RECENT_MAE, MIN_GAIN, RECENT_MAE_DAYS

TRIAL_KEY = ("trial_id", "city")

# Candidate, winner and quality gate labels, as recorded in the run log.
INCUMBENT, CHALLENGER = "Current", "New"
WON_UNOPPOSED = "New (Default)"
WON_BY_GAIN = "New (New Params)"
RETAINED = "Current (Retain Old)"
PASSED = "PASSED"
FAILED = "FAILED"
ERROR = "ERROR"


def score_candidates(
    points: DataFrame,
    trial_key: Sequence[str] = TRIAL_KEY,
    recent_days: int = RECENT_MAE_DAYS,
) -> DataFrame:
    """Compute each candidate's overall ``mae`` and trailing ``recent_mae``; both are null if any prediction failed."""
    candidate_key = [*trial_key, "candidate", "order_text", "seasonal_text"]
    daily_errors = points.select(
        *candidate_key,
        "test_day",
        F.abs(col("actual") - finite_or_null("predicted")).alias("miss"),
    )
    recency_rank = row_number().over(
        Window.partitionBy(candidate_key).orderBy(desc("test_day"))
    )
    n_invalid = count_if(col("miss").isNull())
    return (
        daily_errors.repartition(*trial_key)
        .distinct()
        .withColumn("age", recency_rank)
        .groupBy(candidate_key)
        .agg(
            count("*").cast("int").alias("n_days"),
            F.min("test_day").alias("first_day"),
            F.max("test_day").alias("last_day"),
            n_invalid.cast("int").alias("n_broken"),
            when(n_invalid == 0, avg("miss")).alias("mae"),
            when(
                n_invalid == 0, avg(when(col("age") <= recent_days, col("miss")))
            ).alias("recent_mae"),
        )
    )


def evaluate_quality_gate(
    recent_mae: Column, max_mae: float = MAX_RECENT_MAE
) -> Column:
    """Return PASSED if ``recent_mae`` is at most ``max_mae``, FAILED if it is higher, and ERROR if it is null."""
    return (
        when(recent_mae.isNull(), ERROR)
        .when(recent_mae > max_mae, FAILED)
        .otherwise(PASSED)
    )


def select_winners(
    scores: DataFrame,
    trial_key: Sequence[str] = TRIAL_KEY,
    min_gain: float = MIN_GAIN,
    max_mae: float = MAX_RECENT_MAE,
) -> DataFrame:
    """Return one row per trial with both candidates' orders and errors, the ``winner`` and its ``quality_check``.

    The challenger must beat the incumbent by more than ``min_gain``. A trial with no challenger score is marked
    ERROR. There is no fallback to the loser if the winner fails the gate, so best orders are set only on a pass.
    """
    score_struct = struct(
        "candidate", "order_text", "seasonal_text", "n_days", "mae", "recent_mae"
    )
    pivoted_scores = scores.groupBy(*trial_key).agg(
        F.max(when(col("candidate") == INCUMBENT, score_struct)).alias("current"),
        F.max(when(col("candidate") == CHALLENGER, score_struct)).alias("new"),
    )
    current = col("current")
    new = col("new")
    winner = col("winner")
    best = col("best")
    outcome = when(current.mae.isNull(), WON_UNOPPOSED).when(
        new.mae < current.mae - min_gain, WON_BY_GAIN
    )
    quality_check = evaluate_quality_gate(best.recent_mae, max_mae)
    return (
        pivoted_scores.withColumn(
            "winner", when(new.mae.isNotNull(), outcome.otherwise(RETAINED))
        )
        .withColumn(
            "best", when(winner == RETAINED, current).when(winner.isNotNull(), new)
        )
        .select(
            *trial_key,
            "current",
            "new",
            current.mae.alias("current_mae"),
            new.mae.alias("new_mae"),
            quality_check.alias("quality_check"),
            "winner",
            best.candidate.alias("candidate"),
            best.mae.alias("val_mae"),
            best.recent_mae.alias("check_mae"),
            when(quality_check == PASSED, best.order_text).alias("best_order"),
            when(quality_check == PASSED, best.seasonal_text).alias(
                "best_seasonal_order"
            ),
        )
    )


def get_winner_backtest_points(
    points: DataFrame, decisions: DataFrame, trial_key: Sequence[str] = TRIAL_KEY
) -> DataFrame:
    """Return the backtest points of each winner that passed the quality gate, with their signed ``error``."""
    passed = decisions.filter(col("quality_check") == PASSED)
    distinct_points = points.select(
        *trial_key, "candidate", "test_day", "actual", "predicted"
    ).distinct()
    error = col("predicted") - col("actual")
    return distinct_points.join(
        passed, [*trial_key, "candidate"], "left_semi"
    ).withColumn("error", error)
