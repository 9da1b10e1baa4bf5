"""Reports on the daily deal history.

Duplicate rows count once. After deduplication a deal has at most one row per day, so the number of
snapshot dates bounds the size of every window here, whether per deal or over daily totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.analytics.sales import compute_stage_shares
from dealhouse.entities import CLOSED_LOST, CLOSED_WON
from dealhouse.functions.deals import (
    MONEY_TOTAL_TYPE,
    WEIGHTED_TOTAL_TYPE,
    in_open_stage,
    open_measures,
    total,
)
from dealhouse.models.history import GRAIN
from dealhouse.operators.skew import apply_with_hot_key_isolation
from dealhouse.operators.versions import with_previous_row


def _deduplicate_history(history: DataFrame, *columns: str) -> DataFrame:
    return history.select(*GRAIN, *columns).distinct()


def with_previous_snapshot(history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows and add the date and ``columns`` of the deal's prior row as ``previous``."""

    def lag_and_deduplicate(df: DataFrame, is_hot: bool) -> DataFrame:
        # Duplicates are adjacent once sorted, so only hot keys need a separate distinct() shuffle.
        df = with_previous_row(
            df.distinct() if is_hot else df, *GRAIN, ["snapshot_date", *columns]
        )
        return df.filter("NOT snapshot_date <=> previous.snapshot_date")

    return apply_with_hot_key_isolation(
        history.select(*GRAIN, *columns), "opportunity_id", lag_and_deduplicate
    )


def compute_daily_open_totals(history: DataFrame) -> DataFrame:
    """Compute open totals per snapshot date, and their change since the previous snapshot."""
    daily_totals = (
        _deduplicate_history(history, "stage_name", "amount", "probability")
        .groupBy("snapshot_date")
        .agg(*open_measures(in_open_stage()))
    )
    previous = F.lag(F.struct(*daily_totals.columns)).over(
        Window.orderBy("snapshot_date")
    )
    return daily_totals.withColumn("previous", previous).selectExpr(
        *daily_totals.columns,
        "previous.snapshot_date AS previous_date",
        f"CAST(open_amount - previous.open_amount AS {MONEY_TOTAL_TYPE}) AS open_change",
        f"CAST(weighted_amount - previous.weighted_amount AS {WEIGHTED_TOTAL_TYPE}) AS weighted_change",
    )


def compute_daily_stage_shares(history: DataFrame) -> DataFrame:
    """Compute each stage's share of deal count and amount per snapshot date."""
    return compute_stage_shares(
        _deduplicate_history(history, "stage_name", "amount"), within=["snapshot_date"]
    )


def get_largest_amount_changes(history: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top deals by absolute amount change, breaking ties by ascending id."""
    changed_deals = with_previous_snapshot(history, "amount").filter(
        "amount <> previous.amount"
    )
    change = F.expr(f"CAST(amount - previous.amount AS {MONEY_TOTAL_TYPE})")
    # Spark applies the top-N limit within each partition before shuffling a day into one task.
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        F.abs(change).desc(), "opportunity_id"
    )
    return changed_deals.select(
        "snapshot_date",
        F.row_number().over(rank_window).alias("mover_rank"),
        "opportunity_id",
        F.col("previous.snapshot_date").alias("previous_date"),
        F.col("previous.amount").alias("previous_amount"),
        "amount",
        change.alias("amount_change"),
    ).filter(F.col("mover_rank") <= per_day)


def summarize_stage_transitions(history: DataFrame) -> DataFrame:
    """Return the transition count, deal count and amount change for each pair of stages."""
    return (
        with_previous_snapshot(history, "stage_name", "amount")
        .filter("previous IS NOT NULL AND NOT stage_name <=> previous.stage_name")
        .groupBy(
            "opportunity_id",
            F.col("previous.stage_name").alias("from_stage"),
            F.col("stage_name").alias("to_stage"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("sum(amount - previous.amount) AS change"),
        )
        .groupBy("from_stage", "to_stage")
        .agg(
            F.expr("sum(moves) AS move_count"),
            F.expr("count(*) AS deal_count"),
            total("change").alias("amount_change"),
        )
    )


def summarize_close_date_slippage(history: DataFrame) -> DataFrame:
    """Summarize the frequency and size of close date changes on open deals, by previous stage.

    ``slipped_amount`` is the amount pushed to a later month, and thus out of a monthly forecast.
    """
    snapshots = with_previous_snapshot(
        history.withColumn("is_open", in_open_stage()),
        *("stage_name", "is_open", "amount", "close_date"),
    )
    slip_days = F.datediff("close_date", "previous.close_date")
    is_later_month = F.col("close_date") > F.last_day("previous.close_date")
    return (
        snapshots.filter(
            "is_open AND previous.is_open AND close_date <> previous.close_date"
        )
        .groupBy("previous.stage_name")
        .agg(
            F.count_if(slip_days < 0).alias("pulled_in_count"),
            F.count_if(slip_days > 0).alias("pushed_count"),
            F.avg(F.when(slip_days > 0, slip_days)).alias("mean_days_pushed"),
            total("previous.amount", is_later_month).alias("slipped_amount"),
        )
    )


def compute_daily_bridge(history: DataFrame) -> DataFrame:
    """Reconcile each day's open amount with that of the previous snapshot date.

    closing = opening + added + repriced - won - lost - vanished. The history is scanned once:
    rows are aggregated by snapshot date and the deal's previous snapshot date, and the check for
    consecutive snapshots runs on those aggregates.
    """
    snapshots = history.withColumns(
        {"is_open": in_open_stage(), "amount": F.expr("coalesce(amount, 0)")}
    )
    was_open = F.col("previous.is_open")
    stage = F.col("stage_name")
    date_pair_totals = (
        with_previous_snapshot(snapshots, "stage_name", "is_open", "amount")
        .groupBy("snapshot_date", F.col("previous.snapshot_date").alias("last_seen"))
        .agg(
            total("amount", F.col("is_open")).alias("closing"),
            total("amount", was_open & F.col("is_open")).alias("carried"),
            total("previous.amount", was_open & F.col("is_open")).alias(
                "carried_before"
            ),
            total("previous.amount", was_open & (stage == CLOSED_WON)).alias("won"),
            total("previous.amount", was_open & (stage == CLOSED_LOST)).alias("lost"),
        )
    )
    date_window = Window.orderBy(F.unix_date("snapshot_date"))
    prior_dates_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    is_consecutive = F.expr("last_seen = previous_date")
    daily_totals = (
        date_pair_totals.withColumn(
            "previous_date", F.max("snapshot_date").over(prior_dates_window)
        )
        .groupBy("snapshot_date", "previous_date")
        .agg(
            total("closing").alias("closing"),
            *(
                total(name, is_consecutive).alias(name)
                for name in ("carried", "carried_before", "won", "lost")
            ),
        )
        .withColumn("opening", F.lag("closing").over(date_window))
    )
    amount_exprs = {
        "opening": "opening",
        "added": "closing - carried",
        "repriced": "carried - carried_before",
        "won": "won",
        "lost": "lost",
        "vanished": "opening - carried_before - won - lost",
        "closing": "closing",
    }
    return daily_totals.filter("previous_date IS NOT NULL").selectExpr(
        "snapshot_date",
        "previous_date",
        *(
            f"CAST({expr} AS {MONEY_TOTAL_TYPE}) AS {name}_amount"
            for name, expr in amount_exprs.items()
        ),
    )
