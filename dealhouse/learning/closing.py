"""Competing-risks survival model of when open deals are won or lost.

Wins and losses have separate daily hazard rates: a new deal that closes quickly is nearly always
lost. Each rate is a baseline for the week relative to the planned close date, multiplied by factors
for stage, size and industry. Size matters most when summing amounts, because large deals take
longer and are won less often. Each factor is the ratio of observed outcomes to those expected
without it.

Deals are observed from the first snapshot of each month that shows them open. Deals still open are
right-censored: they add exposure days but no outcome, so a short history does not understate the
time to close.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealhouse.functions.deals import in_open_stage, is_closed, is_open, is_won
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import materialize

_OUTCOMES = ("won", "lost")
# Rates cover this many weeks either side of the planned close date; larger offsets are clamped.
_MAX_WEEK_OFFSET = 13
# Prior strength as a pseudo-count of outcomes, assuming industries differ by about a third.
_INDUSTRY_PRIOR = 10
# Fallback hazard rate when no deal has been observed to close.
_DEFAULT_DAILY_RATE = 0.007


def _size_bucket(amount_col: str) -> Column:
    return F.floor(F.log2(F.greatest(amount_col, F.lit(0)) + 1)).alias("size")


def _industry_join_key() -> Column:
    """Wrap the industry in a struct to make a null-safe join key."""
    return F.struct("industry").alias("sector")


def _sum_exposure_and_outcomes() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("days", *_OUTCOMES)]


def _compute_smoothed_factors(rate: Callable[[str], Column], prior: int = 1) -> Column:
    """Compute a group's observed-to-expected ratio for each outcome.

    The expected count is exposure days times ``rate``. Adding the pseudo-count ``prior`` to both
    counts shrinks the ratio towards 1.
    """
    ratios = {
        n: (F.sum(n) + prior) / (F.sum(F.col("days") * rate(n)) + prior)
        for n in _OUTCOMES
    }
    return F.struct(*(ratio.alias(outcome) for outcome, ratio in ratios.items()))


def _with_exposure_and_outcome(
    observations_df: DataFrame, today: date, horizon: int
) -> DataFrame:
    """Add each deal's exposure ``days`` since its ``seen`` date, and its outcome indicators."""
    censor_date = F.least(F.lit(today), F.date_add("seen", horizon))
    has_outcome = is_closed() & (F.col("close_date") <= censor_date)
    end_date = F.when(has_outcome, F.greatest("close_date", "seen")).otherwise(
        censor_date
    )
    return observations_df.filter(
        is_open() | (F.col("close_date") <= today)
    ).withColumns(
        {
            "days": F.datediff(end_date, "seen") + 1,
            "won": (has_outcome & is_won()).cast("int"),
            "lost": (has_outcome & ~is_won()).cast("int"),
        }
    )


def _aggregate_weekly_exposure(
    history_df: DataFrame, deals_df: DataFrame, today: date, horizon: int
) -> DataFrame:
    """Sum exposure days and outcomes by stage, size and week relative to the planned close date."""
    observations_df = (
        history_df.filter(in_open_stage() & F.col("close_date").isNotNull())
        .groupBy("opportunity_id", F.trunc("snapshot_date", "month"))
        .agg(
            F.expr(
                "min(struct(snapshot_date seen, close_date planned, stage_name)) AS first"
            )
        )
        .select("opportunity_id", "first.*")
    )
    outcomes_df = deals_df.select(
        "opportunity_id", "amount", "close_date", "is_closed", "is_won"
    )
    return (
        _with_exposure_and_outcome(
            observations_df.join(outcomes_df, "opportunity_id"), today, horizon
        )
        .withColumn("start", F.datediff("seen", "planned"))
        .withColumn("stop", F.expr("start + days"))
        .selectExpr(
            "*", f"explode(sequence({-_MAX_WEEK_OFFSET}, {_MAX_WEEK_OFFSET})) AS week"
        )
        .selectExpr(
            "*",
            f"if(week = {-_MAX_WEEK_OFFSET}, start, greatest(start, 7 * week)) AS came",
            f"if(week = {_MAX_WEEK_OFFSET}, stop, least(stop, 7 * week + 7)) AS went",
        )
        .filter("went > came")
        .groupBy("stage_name", _size_bucket("amount"), "week")
        .agg(
            F.expr("sum(went - came) AS days"),
            *(
                F.expr(f"sum(if(went = stop, {outcome}, 0)) AS {outcome}")
                for outcome in _OUTCOMES
            ),
        )
    )


def _aggregate_overall_exposure(
    deals_df: DataFrame, snapshot_dates: list[date], today: date, horizon: int
) -> DataFrame:
    """Sum exposure days and outcomes by size and industry.

    Neither requires history rows, so every deal that was open on a snapshot date is included.
    """
    dates = F.lit(snapshot_dates).cast("array<date>")

    def is_first_open_snapshot_of_month(day: Column, index: Column) -> Column:
        earliest = F.greatest(F.trunc(day, "month"), "created")
        is_first = F.coalesce(F.get(dates, index - 1) < earliest, F.lit(True))
        return (
            is_first
            & (day >= F.col("created"))
            & (is_open() | (day < F.col("close_date")))
        )

    observations_df = deals_df.withColumn(
        "seen", F.explode(F.filter(dates, is_first_open_snapshot_of_month))
    )
    group_keys = [_size_bucket("amount"), _industry_join_key()]
    return (
        _with_exposure_and_outcome(observations_df, today, horizon)
        .groupBy(group_keys)
        .agg(*_sum_exposure_and_outcomes())
    )


def _lookup_weekly_rate(rates: list[float], week: Column) -> Column:
    return F.lit(rates)[
        F.least(F.greatest(week, F.lit(-_MAX_WEEK_OFFSET)), F.lit(_MAX_WEEK_OFFSET))
        + _MAX_WEEK_OFFSET
    ]


@dataclass(frozen=True)
class ClosingModel:
    """Baseline daily hazard rates by week, and factor lookup tables, for wins and losses."""

    today: date
    weekly: dict[str, list[float]]
    factors: list[DataFrame]

    def paced(self, deals_df: DataFrame) -> DataFrame:
        """Add the ``planned`` close date, ``pace`` and ``doubt`` columns to open deals.

        ``pace`` is the hazard multiplier for each outcome: the product of the stage, size and
        industry factors. ``doubt`` is the relative variance of the industry factor.
        """
        deals_df = deals_df.select("*", _size_bucket("amount"), _industry_join_key())
        for factors_df in self.factors:
            deals_df = lookup_join(
                deals_df, factors_df, factors_df.columns[:1], row_key="opportunity_id"
            )
        multiplier_sql = (
            "nvl(of_stage.{0}, 1) * nvl(of_size.{0}, 1) * nvl(of_sector.{0}, 1) AS {0}"
        )
        return deals_df.withColumns(
            {
                "planned": F.coalesce("close_date", F.lit(self.today)),
                "pace": F.struct(
                    *(F.expr(multiplier_sql.format(outcome)) for outcome in _OUTCOMES)
                ),
                "doubt": 1 / (F.zeroifnull("sector_wins") + _INDUSTRY_PRIOR),
            }
        )

    def win_chance(self, start_date: Column, end_date: Column) -> Column:
        """Return the probability that a deal is won within an inclusive date range after today.

        Requires the columns added by ``paced``.
        """

        def apply_daily_hazard(acc: Column, day: Column) -> Column:
            week = F.floor(F.datediff(day, "planned") / 7)
            win_rate, loss_rate = (
                _lookup_weekly_rate(self.weekly[n], week) * F.col("pace")[n]
                for n in _OUTCOMES
            )
            close_prob = acc["open"] * -F.expm1(-win_rate - loss_rate)
            win_prob = F.when(
                day >= start_date, close_prob * win_rate / (win_rate + loss_rate)
            ).otherwise(0)
            return F.struct(acc["open"] - close_prob, acc["won"] + win_prob)

        initial_state = F.expr("struct(1D AS open, 0D AS won)")
        days = F.sequence(F.date_add(F.lit(self.today), 1), end_date)
        return F.aggregate(days, initial_state, apply_daily_hazard)["won"]


def _estimate_weekly_rates(weekly_totals: list[Row], outcome: str) -> list[float]:
    exposure_days = sum(row.days for row in weekly_totals) + 1 / _DEFAULT_DAILY_RATE
    overall_rate = (sum(row[outcome] for row in weekly_totals) + 1) / exposure_days
    rates = {
        row.week: (row[outcome] + 1) / (row.days + 1 / overall_rate)
        for row in weekly_totals
    }
    return [
        rates.get(week, overall_rate)
        for week in range(-_MAX_WEEK_OFFSET, _MAX_WEEK_OFFSET + 1)
    ]


def fit_closing_model(
    history_df: DataFrame, deals_df: DataFrame, today: date, horizon: int
) -> ClosingModel:
    """Fit the model on current deals and their history, censoring after ``horizon`` days."""
    history_df = history_df.filter(F.col("snapshot_date") <= today)
    weekly_exposure_df = materialize(
        _aggregate_weekly_exposure(history_df, deals_df, today, horizon)
    )
    weekly_totals = sorted(
        weekly_exposure_df.groupBy("week").agg(*_sum_exposure_and_outcomes()).collect()
    )
    weekly_rates = {
        outcome: _estimate_weekly_rates(weekly_totals, outcome) for outcome in _OUTCOMES
    }

    def baseline_rate(outcome: str) -> Column:
        return _lookup_weekly_rate(weekly_rates[outcome], F.col("week"))

    stage_factors_df = materialize(
        weekly_exposure_df.groupBy("stage_name").agg(
            _compute_smoothed_factors(baseline_rate).alias("of_stage")
        )
    )

    # History provides the mix of weeks and stages per size bucket; outcomes come from all deals.
    mean_rates = (
        (
            F.sum(F.col("days") * baseline_rate(n) * F.col("of_stage")[n])
            / F.sum("days")
        ).alias(n)
        for n in _OUTCOMES
    )
    stage_exposure_df = lookup_join(
        weekly_exposure_df, stage_factors_df, ["stage_name"]
    )
    mean_rates_df = stage_exposure_df.groupBy("size").agg(
        F.struct(*mean_rates).alias("usual")
    )
    snapshot_dates = history_df.agg(
        F.sort_array(F.collect_set("snapshot_date"))
    ).first()[0]
    overall_exposure_df = materialize(
        _aggregate_overall_exposure(deals_df, snapshot_dates, today, horizon).join(
            mean_rates_df, "size", "left"
        )
    )

    def stage_adjusted_rate(outcome: str) -> Column:
        return F.coalesce(F.col("usual")[outcome], F.lit(median(weekly_rates[outcome])))

    size_factors_df = materialize(
        overall_exposure_df.groupBy("size").agg(
            _compute_smoothed_factors(stage_adjusted_rate).alias("of_size")
        )
    )
    industry_factor = _compute_smoothed_factors(
        lambda outcome: stage_adjusted_rate(outcome) * F.col("of_size")[outcome],
        _INDUSTRY_PRIOR,
    )
    by_industry = lookup_join(overall_exposure_df, size_factors_df, ["size"]).groupBy(
        "sector"
    )
    by_industry = by_industry.agg(
        industry_factor.alias("of_sector"), F.sum("won").alias("sector_wins")
    )
    return ClosingModel(
        today, weekly_rates, [stage_factors_df, size_factors_df, by_industry]
    )
