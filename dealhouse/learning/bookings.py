"""Bookings (won amount) forecast by industry and month, with prediction intervals.

The forecast has two components. Each open deal contributes its amount times the probability that it
is won in the month; see ``learning.closing``. Bookings from deals not yet created are estimated
from what new deals contributed in recent months.
"""

from __future__ import annotations

import math
from datetime import date
from statistics import NormalDist, fmean, median

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealhouse.functions.deals import is_open, is_won
from dealhouse.functions.instants import utc_day
from dealhouse.learning.closing import ClosingModel, fit_closing_model
from dealhouse.storage.scratch import materialize

# Lookback window for estimating the run rate of new business.
_RECENT_MONTHS = 3
# This multiple of the median squared deviation corresponds to three standard deviations.
_DEVIATION_CAP_FACTOR = 20
# Fallback when there is too little history to estimate volatility.
_DEFAULT_VOLATILITY = 0.3


def _month_index(date_col: Column | str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def _collect_past_bookings(wins_df: DataFrame, months: int) -> list[Row]:
    """Collect the last year's bookings by ``months_ago`` and deal ``age``, capped at ``months``."""
    age = F.least(_month_index("close_date") - _month_index("created"), F.lit(months))
    return (
        wins_df.groupBy("months_ago", F.greatest(age, F.lit(0)).alias("age"))
        .agg(F.expr("sum(amount) AS amount"), F.expr("sum(amount * amount) AS squares"))
        .collect()
    )


def _estimate_monthly_volatility(past_bookings: list[Row]) -> float:
    """Estimate the relative deviation of monthly bookings from the trend of adjacent months.

    Second differences of the log totals remove steady growth. Squared deviations are capped at a
    multiple of their median so that a single outlier cannot dominate the estimate.
    """
    totals = [
        sum(row.amount for row in past_bookings if row.months_ago == lag)
        for lag in range(12)
    ]
    # A second difference has six times the variance of a single month.
    squared_deviations = [
        math.log(newer * older / current**2) ** 2 / 6
        for newer, current, older in zip(totals, totals[1:], totals[2:])
        if newer and current and older
    ]
    if not squared_deviations:
        return _DEFAULT_VOLATILITY
    return math.sqrt(
        fmean(
            min(x, _DEVIATION_CAP_FACTOR * median(squared_deviations))
            for x in squared_deviations
        )
    )


def _expand_forecast_months(df: DataFrame, today: date, months: int) -> DataFrame:
    expanded_df = df.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    return expanded_df.withColumn(
        "forecast_month", F.add_months(F.lit(today.replace(day=1)), "ahead")
    )


def _forecast_open_deals(
    deals_df: DataFrame, model: ClosingModel, months: int
) -> DataFrame:
    """Estimate the mean and variance of monthly bookings from open deals."""
    cohorts = model.paced(deals_df).groupBy("industry", "planned", "pace", "doubt")
    totals_df = cohorts.agg(
        F.expr("sum(amount) AS amount"), F.expr("sum(amount * amount) AS squares")
    )
    win_probability = model.win_chance(
        F.col("forecast_month"), F.last_day("forecast_month")
    )
    return (
        _expand_forecast_months(totals_df, model.today, months)
        .withColumn("chance", win_probability)
        .selectExpr(
            "industry",
            "forecast_month",
            "chance * amount AS from_open_deals",
            "0D AS from_new_deals",
            "chance * (1 - chance) * squares AS variance",
            "doubt",
        )
    )


def _forecast_new_deals(
    wins_df: DataFrame, past_bookings: list[Row], today: date, months: int
) -> DataFrame:
    """Estimate the mean and variance of monthly bookings from deals not yet created.

    Few deals are created and won within the horizon, so their recent bookings are pooled across
    industries, then allocated by each industry's share of the last year's won amount.
    """
    divisor = _RECENT_MONTHS * (sum(row.amount for row in past_bookings) or 1.0)
    recent = [row for row in past_bookings if row.months_ago < _RECENT_MONTHS]

    def allocate_to_industry(metric: str) -> Column:
        # A deal won n months after its creation month counts as new at horizons greater than n.
        totals = [
            sum(r[metric] for r in recent if r.age <= n) / divisor
            for n in range(months)
        ]
        return F.col("won") * F.element_at(F.lit(totals), F.col("ahead"))

    industry_totals_df = wins_df.groupBy("industry").agg(F.sum("amount").alias("won"))
    return _expand_forecast_months(industry_totals_df, today, months).select(
        "industry",
        "forecast_month",
        F.lit(0.0).alias("from_open_deals"),
        allocate_to_industry("amount").alias("from_new_deals"),
        allocate_to_industry("squares").alias("variance"),
    )


def _with_prediction_interval(
    totals_df: DataFrame, volatility: float, coverage: float
) -> DataFrame:
    """Add gamma distribution bounds, since a sum of few wins is right-skewed and may be near 0."""
    relative_variance = F.zeroifnull(
        F.try_divide("variance", F.pow("forecast_amount", 2))
    )
    # Wilson-Hilferty approximation: the cube root of a gamma variable is nearly normal.
    stddev = F.sqrt(relative_variance + F.zeroifnull("doubt") + volatility**2) / 3
    margin = stddev * NormalDist().inv_cdf((1 + coverage) / 2)
    mean = 1 - stddev * stddev
    amount = F.col("forecast_amount")
    return totals_df.withColumns(
        {
            "lower_amount": amount * F.pow(F.greatest(mean - margin, F.lit(0)), 3),
            "upper_amount": amount * F.pow(F.greatest(mean + margin, F.lit(1)), 3),
        }
    ).drop("variance", "doubt")


def forecast_bookings(
    features_df: DataFrame,
    history_df: DataFrame,
    today: date,
    months: int = 3,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast the won amount per industry for each of the ``months`` after the current month.

    ``features_df`` comes from ``learning.deals.build_deal_features``. The forecast is the sum of
    ``from_open_deals`` and ``from_new_deals``. ``coverage`` is the nominal coverage probability of
    the prediction interval, which accounts for variance in individual deal outcomes, uncertainty
    in the industry's rates and month-to-month volatility.
    """
    deals_df = materialize(
        features_df.select(
            *(
                "opportunity_id",
                "industry",
                "stage_name",
                "close_date",
                "is_closed",
                "is_won",
            ),
            F.expr("double(greatest(amount, 0)) AS amount"),
            utc_day("created_at").alias("created"),
        )
    )
    last_complete_month = _month_index(F.date_add(F.lit(today), 1)) - 1
    months_ago = last_complete_month - _month_index("close_date")
    wins_df = deals_df.filter(is_won() & months_ago.between(0, 11)).withColumn(
        "months_ago", months_ago
    )
    past_bookings = _collect_past_bookings(wins_df, months)
    model = fit_closing_model(history_df, deals_df, today, horizon=31 * months)
    totals_df = (
        _forecast_open_deals(deals_df.filter(is_open()), model, months)
        .unionByName(
            _forecast_new_deals(wins_df, past_bookings, today, months),
            allowMissingColumns=True,
        )
        .groupBy("industry", "forecast_month")
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("from_open_deals", "from_new_deals", "variance")
            ),
            F.max("doubt").alias("doubt"),
        )
        .withColumn("forecast_amount", F.expr("from_open_deals + from_new_deals"))
    )
    return _with_prediction_interval(
        totals_df, _estimate_monthly_volatility(past_bookings), coverage
    )
