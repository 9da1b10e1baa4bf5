"""Reports on current deals. ``deals`` is the fact table or the current-state table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.deals import (
    WEIGHTED_TOTAL_TYPE,
    is_closed,
    is_open,
    is_won,
    open_measures,
    safe_divide,
    total,
    weighted_amount,
)
from dealhouse.operators.ordering import with_descending_rank


def close_month() -> Column:
    """Truncate the close date to the first day of its month."""
    return F.trunc("close_date", "month").alias("close_month")


def _outcome_counts() -> list[Column]:
    return [
        F.count_if(is_closed()).alias("closed_count"),
        F.count_if(is_won()).alias("won_count"),
    ]


def _win_rate() -> Column:
    return safe_divide(F.count_if(is_won()), F.count_if(is_closed())).alias("win_rate")


def compute_headline_metrics(deals: DataFrame) -> DataFrame:
    """Return a single row with the deal count, open totals, win rate and average deal size."""
    return deals.agg(
        F.expr("count(*) AS opportunity_count"),
        *open_measures(is_open()),
        *_outcome_counts(),
        _win_rate(),
        safe_divide(F.sum("amount"), F.count("amount")).alias("average_deal_size"),
    )


def compute_stage_shares(deals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute each stage's count and amount, and their shares overall or per ``within`` group."""
    stage_totals = deals.groupBy(*within, "stage_name").agg(
        F.expr("count(*) AS deal_count"), total("amount").alias("total_amount")
    )
    # Each window partition holds only one row per stage.
    group_window = Window.partitionBy(*within)
    return stage_totals.withColumns(
        {
            "count_share": safe_divide(
                "deal_count", F.sum("deal_count").over(group_window)
            ),
            "amount_share": safe_divide(
                "total_amount", F.sum("total_amount").over(group_window)
            ),
        }
    )


def compute_open_totals(deals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute open deal count, amount and weighted amount for each group that has open deals."""
    return deals.filter(is_open()).groupBy(*group_cols).agg(*open_measures())


def aggregate_open_by_due_date(
    deals: DataFrame, today: date, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Bucket open totals by days to close: overdue, up to each of ``horizons``, later or undated."""
    days_to_close = F.datediff("close_date", F.lit(today))
    bucket = F.when(days_to_close.isNull(), "undated").when(
        days_to_close < 0, "overdue"
    )
    for prev_horizon, horizon in zip((-1, *horizons), horizons):
        bucket = bucket.when(days_to_close <= horizon, f"{prev_horizon + 1}-{horizon}")
    return compute_open_totals(deals, bucket.otherwise("later").alias("bucket"))


def get_deals_closing_soon(
    fact: DataFrame, today: date, min_probability: int = 70, within_days: int = 30
) -> DataFrame:
    """Return high-probability open deals due today or in the next ``within_days`` days."""
    days_to_close = F.datediff("close_date", F.lit(today))
    is_likely = F.col("probability") >= min_probability
    return fact.filter(
        is_open() & is_likely & days_to_close.between(0, within_days)
    ).select(
        "opportunity_id",
        "opportunity_name",
        "account_name",
        "stage_name",
        "amount",
        "probability",
        "close_date",
        days_to_close.alias("days_to_close"),
        weighted_amount().cast(WEIGHTED_TOTAL_TYPE).alias("weighted_amount"),
    )


def rank_owners(deals: DataFrame, today: date) -> DataFrame:
    """Summarize each owner's open, overdue and won deals, and rank owners by won amount.

    ``deals`` must be the current-state table because the fact table has no owner column.
    """
    is_overdue = is_open() & (F.col("close_date") < today)
    owner_stats = deals.groupBy("owner_id").agg(
        *open_measures(is_open()),
        F.count_if(is_overdue).alias("overdue_count"),
        *_outcome_counts(),
        total("amount", is_won()).alias("won_amount"),
        _win_rate(),
    )
    return with_descending_rank(owner_stats, "won_amount", "owner_rank")
