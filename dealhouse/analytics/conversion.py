"""Observed win rates by stage and by entered probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.analytics.sales import close_month, compute_open_totals
from dealhouse.analytics.trends import with_previous_snapshot
from dealhouse.entities import CLOSED_LOST, CLOSED_WON
from dealhouse.functions.deals import (
    in_open_stage,
    is_closed,
    is_won,
    sum_open_measures,
)
from dealhouse.operators.walks import compute_hitting_probabilities
from dealhouse.storage.scratch import materialize


def _get_closed_outcomes(deals: DataFrame) -> DataFrame:
    return deals.filter(is_closed()).select("opportunity_id", is_won().alias("won"))


def compute_stage_win_rates(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each stage's win rate over currently closed deals with a snapshot in that stage."""
    deal_stages = (
        history.filter("stage_name IS NOT NULL")
        .select("opportunity_id", "stage_name")
        .distinct()
    )
    return (
        deal_stages.join(_get_closed_outcomes(deals), "opportunity_id")
        .groupBy("stage_name")
        .agg(F.expr("count(*) AS closed_deals"), F.expr("count_if(won) AS won_deals"))
        .withColumn("win_rate", F.expr("won_deals / closed_deals"))
    )


def compute_adjusted_forecast(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute open totals per close month, plus the amount weighted by ``compute_stage_win_rates``.

    Deals in a stage with no rate use their entered probability; ``fallback_count`` counts them.
    """
    win_rates = compute_stage_win_rates(history, deals).select("stage_name", "win_rate")
    return (
        compute_open_totals(deals, close_month(), "stage_name")
        .join(win_rates, "stage_name", "left")
        .groupBy("close_month")
        .agg(
            *sum_open_measures(),
            F.expr(
                "sum(coalesce(open_amount * win_rate, weighted_amount)) AS adjusted_amount"
            ),
            F.expr("sum(if(win_rate IS NULL, open_count, 0)) AS fallback_count"),
        )
    )


def compute_calibration(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare each closed deal's first entered probability with its outcome, in 10-point bins."""
    initial_estimates = (
        history.filter(in_open_stage() & F.col("probability").between(0, 100))
        .groupBy("opportunity_id")
        .agg(F.expr("min_by(probability, snapshot_date) AS probability"))
    )
    return (
        initial_estimates.join(_get_closed_outcomes(deals), "opportunity_id")
        .selectExpr(
            "CAST(least(probability DIV 10, 9) * 10 AS int) AS band",
            "CAST(probability AS double) / 100 AS estimate",
            "if(won, 1D, 0D) AS outcome",
        )
        .groupBy("band")
        .agg(
            F.expr("count(*) AS deal_count"),
            F.expr("avg(estimate) AS mean_estimate"),
            F.expr("avg(outcome) AS win_rate"),
            F.expr("avg(pow(estimate - outcome, 2)) AS brier_score"),
        )
    )


def compute_eventual_win_probabilities(history: DataFrame) -> DataFrame:
    """Estimate each stage's eventual win probability from a Markov chain of observed transitions.

    Unlike ``compute_stage_win_rates``, this also uses deals that are still open.
    """
    source_stage = F.expr(
        "if(previous.stage_name <> stage_name, previous.stage_name, NULL) AS source"
    )
    counts = materialize(
        with_previous_snapshot(history, "stage_name")
        .filter("stage_name IS NOT NULL")
        .groupBy(source_stage, F.col("stage_name").alias("target"))
        .agg(F.expr("count(*) AS weight"))
    )
    transitions = counts.filter("source IS NOT NULL")
    win_probabilities = compute_hitting_probabilities(
        transitions.filter(F.col("source") != CLOSED_LOST), CLOSED_WON
    )
    return (
        counts.selectExpr("target AS node", "0L AS weight")
        .union(transitions.select("source", "weight"))
        .groupBy("node")
        .agg(F.expr("sum(weight) AS moves_out"))
        .join(win_probabilities, "node", "left")
        .selectExpr(
            "node AS stage_name", "moves_out", "coalesce(chance, 0D) AS win_chance"
        )
    )
