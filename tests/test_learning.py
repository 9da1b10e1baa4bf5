"""Evaluate the ML models on held-out data. The sales data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT, OPPORTUNITY
from dealhouse.functions.deals import is_won
from dealhouse.learning import queries
from dealhouse.learning.bookings import forecast_bookings
from dealhouse.learning.deals import days_to_win, build_deal_features, win_probabilities
from dealhouse.learning.loads import detect_anomalous_extracts
from dealhouse.learning.segments import FEATURE_COLUMNS, segment_accounts
from dealhouse.models.current import get_current_rows
from dealhouse.session import create_small_df
from dealhouse.sources.archive import Archive
from tests.helpers import january, create_raw_df, raw_row, collect_tuples, utc

TODAY = date(2024, 1, 31)
INDUSTRIES = ["Mining", "Retail", "Travel", None]


def _generate_deals(per_day: int) -> list[dict]:
    """Generate deals and their final outcomes, from ten months before TODAY to three months after."""
    rng = random.Random(5)
    deals = []
    for index in range(390 * per_day):
        created_date = TODAY + timedelta(index // per_day - 299)
        is_warm_lead = rng.random() < 0.4
        planned_close_date = created_date + timedelta(
            rng.randint(20, 60) * (1 if is_warm_lead else 2)
        )
        deals.append(
            {
                "id": str(index),
                "industry": rng.choice(INDUSTRIES),
                "kind": "warm" if is_warm_lead else "cold",
                "amount": round(rng.lognormvariate(9, 1)),
                "created": created_date,
                "planned": planned_close_date,
                "closed": planned_close_date + timedelta(rng.randint(-5, 40)),
                "won": rng.random() < (0.7 if is_warm_lead else 0.2),
            }
        )
    return deals


def _build_current_snapshot(spark, deals: list[dict]):
    rows = [
        (
            d["id"],
            d["industry"],
            d["kind"],
            d["kind"],
            d["amount"],
            utc(str(d["created"])),
        )
        + (
            (d["closed"], True, d["won"])
            if d["closed"] <= TODAY
            else (d["planned"], False, False)
        )
        for d in deals
        if d["created"] <= TODAY
    ]
    return create_small_df(
        spark,
        rows,
        "opportunity_id string, industry string, stage_name string, lead_source string,"
        " amount decimal(18,2), created_at timestamp, close_date date, is_closed boolean,"
        " is_won boolean",
    ).selectExpr(
        "*",
        *(f"string(NULL) AS {name}" for name in ("opportunity_type", "account_type")),
        *(f"int(NULL) AS {name}" for name in ("number_of_employees", "annual_revenue")),
    )


def test_win_probabilities_rank_held_out_deals_and_are_calibrated(spark, sample):
    scored_pdf = queries.win_probability_model(spark, sample).toArrow().to_pandas()
    test_pdf, train_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("test", "train")
    )
    won_scores, lost_scores = (
        test_pdf.win_probability[test_pdf.won == label].to_numpy()
        for label in (True, False)
    )
    assert (won_scores[:, None] > lost_scores).mean() >= 0.7
    assert train_pdf.win_probability.mean() == pytest.approx(
        train_pdf.won.mean(), abs=0.01
    )
    assert scored_pdf.win_probability.between(0, 1).all()
    assert (scored_pdf.won.isna() == (scored_pdf.split == "score")).all()


def test_days_to_win_beats_median_baseline_on_held_out_deals(spark, sample):
    scored_pdf = queries.days_to_win_model(spark, sample).toArrow().to_pandas()
    test_pdf, train_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("test", "train")
    )

    def mean_absolute_log_error(predicted_days) -> float:
        return np.abs(np.log1p(predicted_days) - np.log1p(test_pdf.actual_days)).mean()

    assert mean_absolute_log_error(
        test_pdf.predicted_days
    ) < 0.9 * mean_absolute_log_error(train_pdf.actual_days.median())
    assert (scored_pdf.predicted_days >= 0).all()


@pytest.mark.parametrize("model", [win_probabilities, days_to_win])
def test_held_out_labels_do_not_leak_into_model(spark, model):
    deals_df = _build_current_snapshot(spark, _generate_deals(per_day=2))
    baseline_rows = collect_tuples(model(deals_df))
    is_held_out = F.col("opportunity_id").isin(
        [row[0] for row in baseline_rows if row[1] == "test"]
    )
    relabeled_df = deals_df.withColumns(
        {
            "is_won": F.col("is_won") | is_held_out,
            "close_date": F.date_add("close_date", is_held_out.cast("int") * 99),
        }
    )
    new_predictions = {row[0]: row[-1] for row in collect_tuples(model(relabeled_df))}
    assert [new_predictions[row[0]] for row in baseline_rows] == pytest.approx(
        [row[-1] for row in baseline_rows]
    )


def test_segments_are_compact_and_non_empty(spark, sample):
    segments_pdf = queries.account_segments(spark, sample).toArrow().to_pandas()
    features = np.log1p(segments_pdf[list(FEATURE_COLUMNS)].astype(float).to_numpy())
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments_pdf.segment) == set(range(8))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize("sizes", [[3, 3, 3], [3, 3, 900, 900]])
def test_identical_accounts_share_a_segment(spark, sizes):
    schema = ", ".join(f"{name} int" for name in FEATURE_COLUMNS)
    rows = collect_tuples(
        segment_accounts(create_small_df(spark, [(n, 1, 0, 0) for n in sizes], schema))
    )
    assert len(set(rows)) == len({row[-1] for row in rows}) == len(set(sizes))


def test_bookings_forecast_matches_future_actuals(spark):
    deals = _generate_deals(per_day=40)
    snapshot_dates = [TODAY - timedelta(days_ago) for days_ago in range(60, 150, 14)]
    history_df = create_small_df(
        spark,
        (
            (d["id"], day, d["kind"], d["planned"])
            for d in deals
            for day in snapshot_dates
            if d["created"] <= day < d["closed"]
        ),
        "opportunity_id string, snapshot_date date, stage_name string, close_date date",
    )
    actuals = Counter()
    for deal in deals:
        actuals[deal["industry"], deal["closed"].replace(day=1)] += (
            deal["amount"] * deal["won"]
        )

    forecast = forecast_bookings(
        _build_current_snapshot(spark, deals), history_df, TODAY
    ).collect()
    results = [(row, actuals[row.industry, row.forecast_month]) for row in forecast]
    assert {row[:2] for row in forecast} == {
        (industry, date(2024, month, 1))
        for industry in INDUSTRIES
        for month in (2, 3, 4)
    }
    actual_total = sum(actual for _, actual in results)
    assert sum(row.forecast_amount for row in forecast) == pytest.approx(
        actual_total, rel=0.1
    )
    assert (
        sum(abs(row.forecast_amount - actual) for row, actual in results)
        < 0.15 * actual_total
    )
    assert (
        sum(row.lower_amount <= actual <= row.upper_amount for row, actual in results)
        >= 9
    )
    assert all(row.upper_amount < 2 * row.lower_amount for row in forecast)


def test_only_extracts_with_injected_anomalies_are_flagged(spark):
    rng = random.Random(6)
    rows = [
        raw_row(
            str(n),
            pulled=day,
            amount=None if day == 9 or rng.random() < 0.1 else "5",
            stagename=rng.choice("abcccccccc" if day == 14 else "abc"),
        )
        for day in range(1, 21)
        for n in range({5: 900, 17: 40}.get(day, rng.randint(180, 220)))
    ]
    scored_df = detect_anomalous_extracts(
        {OPPORTUNITY: create_raw_df(spark, OPPORTUNITY, *rows)}
    )
    anomalies_df = scored_df.where("is_unusual").selectExpr(
        "extracted_at",
        "if(mix_score > 5, oddest_metric, string(int(signum(volume_score))))",
    )
    assert dict(collect_tuples(anomalies_df)) == {
        january(5): "1",
        january(9): "amount filled",
        january(14): "stagename = c",
        january(17): "-1",
    }


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.win_probability_model, "win_probability"),
        (queries.days_to_win_model, "predicted_days"),
        (queries.account_segments, "segment"),
        (queries.bookings_forecast_model, "upper_amount"),
        (queries.load_anomaly_model, "mix_score"),
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, awkward, empty, query, column):
    values = np.array(collect_tuples(query(spark, awkward).select(column)), dtype=float)
    assert values.size and np.isfinite(values).all() and (values >= 0).all()
    assert query(spark, empty).collect() == []


def test_new_category_is_flagged_in_high_cardinality_column(spark):
    rows = [
        raw_row(
            str(n),
            pulled=day,
            stagename="new" if day == 7 and n < 32 else f"usual {n % 50}",
        )
        for day in range(1, 13)
        for n in range(400)
    ]
    scored_df = detect_anomalous_extracts(
        {OPPORTUNITY: create_raw_df(spark, OPPORTUNITY, *rows)}
    )
    anomalies_df = scored_df.where("is_unusual").select("extracted_at", "oddest_metric")
    assert collect_tuples(anomalies_df) == [(january(7), "stagename = new")]


def test_full_load_mass_update_and_blank_fields_are_flagged(spark, sample):
    scored_pdf = queries.load_anomaly_model(spark, sample).toArrow().to_pandas()
    opportunity_pdf = scored_pdf[scored_pdf.sf_object == "Opportunity"]
    volume_spike_days = (
        opportunity_pdf.extracted_at[opportunity_pdf.volume_score > 5]
        .dt.tz_convert("UTC")
        .dt.day
    )
    # The extract on the 28th catches up after the missed extract on the 27th.
    assert set(volume_spike_days) == {1, 13, 28}
    blank_fields_pdf = scored_pdf[
        scored_pdf.oddest_metric.str.endswith("filled")
        & (scored_pdf.observed_share == 0)
    ]
    assert blank_fields_pdf[blank_fields_pdf.is_unusual].sf_object.nunique() == 3


def test_rarest_category_in_high_cardinality_feature_affects_prediction(spark):
    deals = _generate_deals(per_day=12)
    for index, deal in enumerate(deals):
        deal |= (
            {"kind": "zz", "won": True}
            if index % 101 == 0
            else {"kind": str(index % 50)}
        )
    scores_by_id = {
        row[0]: row[-1]
        for row in collect_tuples(
            win_probabilities(_build_current_snapshot(spark, deals))
        )
    }
    rare_category_scores = [
        score for deal_id, score in scores_by_id.items() if int(deal_id) % 101 == 0
    ]
    assert np.mean(rare_category_scores) > np.mean(list(scores_by_id.values())) + 0.3


def _run_january_backtest(spark, archive_dir) -> list[tuple]:
    """Forecast from the first extract and history; return (forecast row, actual) per industry."""
    archive = Archive(spark, str(archive_dir))

    def build_features_as_of(end):
        current_dfs = (
            get_current_rows(archive.landed(e, end=end), e)
            for e in (OPPORTUNITY, ACCOUNT)
        )
        return build_deal_features(*current_dfs)

    forecast_df = forecast_bookings(
        build_features_as_of(january(2)), archive.history(), date(2023, 12, 31), 1
    )
    wins_df = build_features_as_of(None).where(
        is_won() & (F.trunc("close_date", "month") == "2024-01-01")
    )
    # The last extract covers only 29 of January's 31 days, so scale up to the full month.
    actuals = dict(
        collect_tuples(
            wins_df.groupBy("industry").agg(
                F.expr("sum(greatest(amount, 0D)) * 31 / 29")
            )
        )
    )
    return [(row, actuals.get(row.industry, 0)) for row in forecast_df.collect()]


def _forecast_to_actual_ratio(results: list[tuple]) -> float:
    return sum(row.forecast_amount for row, _ in results) / sum(
        actual for _, actual in results
    )


def test_backtest_total_is_accurate_and_intervals_cover_most_industries(
    spark, data_dir
):
    results = _run_january_backtest(spark, data_dir / "sf0.1")
    assert _forecast_to_actual_ratio(results) == pytest.approx(1, abs=0.15)
    within_interval = [
        row.lower_amount <= actual <= row.upper_amount for row, actual in results
    ]
    assert 0.7 <= np.mean(within_interval) <= 0.9


def test_backtest_total_is_accurate_on_small_sample(spark, sample):
    assert _forecast_to_actual_ratio(
        _run_january_backtest(spark, sample)
    ) == pytest.approx(1, abs=0.15)
