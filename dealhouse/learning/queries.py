"""Entry points that run each ML model on the full archive in ``folder``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealhouse.entities import ACCOUNT, ENTITIES, OPPORTUNITY
from dealhouse.functions.instants import to_utc_date
from dealhouse.learning.bookings import forecast_bookings
from dealhouse.learning.deals import days_to_win, build_deal_features, win_probabilities
from dealhouse.learning.loads import detect_anomalous_extracts
from dealhouse.learning.segments import build_account_features, segment_accounts
from dealhouse.models.current import get_current_rows
from dealhouse.models.staging import stage_raw
from dealhouse.sources.archive import AS_OF, Archive


def _load_deal_features(archive: Archive) -> DataFrame:
    raw_deals = archive.landed(OPPORTUNITY)
    accounts = get_current_rows(archive.landed(ACCOUNT), ACCOUNT)
    return build_deal_features(
        get_current_rows(raw_deals, OPPORTUNITY),
        accounts,
        stage_raw(raw_deals, OPPORTUNITY),
    )


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each deal's win probability with a model trained on closed deals."""
    return win_probabilities(_load_deal_features(Archive(spark, folder)))


def days_to_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the days to win for open deals with a model trained on won deals."""
    return days_to_win(_load_deal_features(Archive(spark, folder)))


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into eight segments by size and deal activity."""
    archive = Archive(spark, folder)
    accounts, deals = (
        get_current_rows(archive.landed(e), e) for e in (ACCOUNT, OPPORTUNITY)
    )
    return segment_accounts(build_account_features(accounts, deals))


def bookings_forecast_model(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the won amount per industry for each of the next three months, with intervals."""
    archive = Archive(spark, folder)
    return forecast_bookings(
        _load_deal_features(archive), archive.history(), to_utc_date(as_of)
    )


def load_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each extract against its object's baseline volume and value distribution."""
    archive = Archive(spark, folder)
    return detect_anomalous_extracts(
        {entity: archive.landed(entity) for entity in ENTITIES}
    )
