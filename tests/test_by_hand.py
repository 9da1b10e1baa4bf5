"""Test reports, audits and profiles against hand-computed rows on a small synthetic archive.

The as-of date is 31 January 2024, and a deal named ``d30`` is due to close 30 days later.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from dealhouse.analytics import queries as reports
from dealhouse.quality import queries as audits
from tests.awkward import SCHEMAS, write_archive
from tests.helpers import january, raw_row, collect_tuples, utc

LOCATION_COLUMNS = ("billingcountry", "billingstate", "billingcity")
ACCOUNTS = [
    ("id", "name", "industry", "type", *LOCATION_COLUMNS, "active__c"),
    ("A", "Acme", "Technology", "Prospect", "US", "CA", "LA", "Yes"),
    ("B", "Acme", "Retail", "Customer - Direct", "US", "NY", None, "No"),
    ("C", "Corp", None, "", None, None, None, "Yes"),
]
OPPORTUNITIES = [
    (
        "id",
        "accountid",
        "stagename",
        "amount",
        "probability",
        "closedate",
        "isclosed",
        "iswon",
    ),
    ("d0", "A", "Qualification", "100", "70", "2024-01-31", "false", "false"),
    ("d30", "B", "Qualification", "200", "70", "2024-03-01", None, "true"),
    ("d31", "A", "Prospecting", "50", "90", "2024-03-02", "no", "no"),
    ("d60", "C", "Prospecting", "10", "50", "2024-03-31", "0", "0"),
    ("d61", "unknown", None, "-20", "50", "2024-04-01", "f", "f"),
    ("d90", "A", "Qualification", "n/a", "10", "2024-04-30", "f", "f"),
    ("d91", "A", "Qualification", "50", None, "2024-05-01", "f", "f"),
    ("overdue", "C", "Prospecting", "30", "100", "2024-01-30", "f", "f"),
    ("unsure", None, "Prospecting", "100", "69.99", "2024-02-10", "f", "f"),
    ("undated", "B", "Prospecting", "0", "80", "2024-02-30", "f", "f"),
    ("won", "A", "Closed Won", "400", "100", "2024-01-31", "true", "true"),
    ("lost", "B", "Closed Lost", "80", "0", "2024-01-05", "true", None),
]
DEC_4, DEC_5, DEC_8 = (date(2023, 12, day) for day in (4, 5, 8))
HISTORY = [
    tuple(SCHEMAS["opportunity_snapshots"])[:5],
    ("won", DEC_4, "Early", 300, 50),
    ("won", DEC_5, "Early", 350, 50),
    ("won", DEC_8, "Closed Won", 400, 100),
    ("lost", DEC_4, "Early", 130, 10),
    ("lost", DEC_4, "Early", 130, 10),
    ("lost", DEC_5, "Late", 80, 10),
    ("lost", DEC_8, "Closed Lost", 80, 0),
    ("d0", DEC_4, None, 40, 50),
    ("d0", DEC_8, "Late", 100, 70),
    ("purged", DEC_5, "Early", None, None),
]
TEN_MINUTES_LATE = utc("2024-01-08 23:50:00")
LATER = utc("2024-01-08 23:49:59")
CONTACTS = [
    raw_row("changed", 9, 10, email="x", createddate="b"),
    raw_row("again", 9, 10, email="x", phone="1", createddate="a"),
    raw_row("stale", 8, 10, email="x", phone="1", createddate=""),
    raw_row("deleted", 5, 10, email=" ", phone="1", createddate="2024-01-01 00:00:00"),
    *[raw_row("changed", 10, 11, email="x")] * 2,
    raw_row("again", 9, 11, email="x", phone="1"),
    raw_row("stale", 7, 11, email="x"),
    raw_row("deleted", 10, 11, email="", isdeleted="true"),
    raw_row("just", pulled=11, systemmodstamp=TEN_MINUTES_LATE.isoformat()),
    raw_row("late", pulled=11, systemmodstamp=LATER.isoformat()),
    raw_row(None, 10, 11),
]

# Open deal (count, amount, weighted amount) for account A, account B and all other deals.
OF_A = (4, 200, 115)
OF_B = (2, 200, 140)
OF_REST = (4, 120, 94.99)

EXPECTED = {
    reports.deal_kpis: [(12, 10, 520, 349.99, 2, 1, 0.5, 1_000 / 11)],
    reports.stage_distribution: [
        ("Qualification", 4, 350, 4 / 12, 0.35),
        ("Prospecting", 5, 190, 5 / 12, 0.19),
        (None, 1, -20, 1 / 12, -0.02),
        ("Closed Won", 1, 400, 1 / 12, 0.4),
        ("Closed Lost", 1, 80, 1 / 12, 0.08),
    ],
    reports.close_date_buckets: [
        ("overdue", 1, 30, 30),
        ("0-30", 3, 400, 279.99),
        ("31-60", 2, 60, 50),
        ("61-90", 2, -20, -10),
        ("later", 1, 50, 0),
        ("undated", 1, 0, 0),
    ],
    reports.open_deals_by_industry: [
        ("Technology", *OF_A),
        ("Retail", *OF_B),
        (None, *OF_REST),
    ],
    reports.open_deals_by_account_type: [
        ("Prospect", *OF_A),
        ("Customer - Direct", *OF_B),
        ("", 2, 40, 35),
        (None, 2, 80, 59.99),
    ],
    reports.top_accounts: [(1, "A", "Acme", *OF_A)],
    reports.open_deals_by_geography: [
        ("city", "US", "CA", "LA", *OF_A),
        ("city", "US", "NY", None, *OF_B),
        ("city", None, None, None, *OF_REST),
        ("state", "US", "CA", None, *OF_A),
        ("state", "US", "NY", None, *OF_B),
        ("state", None, None, None, *OF_REST),
        ("country", "US", None, None, 6, 400, 255),
        ("country", None, None, None, *OF_REST),
        ("total", None, None, None, 10, 520, 349.99),
    ],
    reports.open_opportunities: [("d0", 100), ("d90", None)],
    reports.forecast_by_month: [
        (date(2024, 1, 1), 2, 130, 100),
        (date(2024, 2, 1), 1, 100, 69.99),
        (date(2024, 3, 1), 3, 260, 190),
        (date(2024, 4, 1), 2, -20, -10),
        (date(2024, 5, 1), 1, 50, 0),
        (None, 1, 0, 0),
    ],
    reports.likely_to_close: [
        ("d0", None, "Acme", "Qualification", 100, 70, date(2024, 1, 31), 0, 70),
        ("d30", None, "Acme", "Qualification", 200, 70, date(2024, 3, 1), 30, 140),
    ],
    reports.open_amount_trend: [
        (DEC_4, 3, 470, 183, None, None, None),
        (DEC_5, 3, 430, 183, DEC_4, -40, 0),
        (DEC_8, 1, 100, 70, DEC_5, -330, -113),
    ],
    reports.stage_mix_trend: [
        (DEC_4, "Early", 2, 430, 2 / 3, 430 / 470),
        (DEC_4, None, 1, 40, 1 / 3, 40 / 470),
        (DEC_5, "Early", 2, 350, 2 / 3, 350 / 430),
        (DEC_5, "Late", 1, 80, 1 / 3, 80 / 430),
        (DEC_8, "Closed Won", 1, 400, 1 / 3, 400 / 580),
        (DEC_8, "Closed Lost", 1, 80, 1 / 3, 80 / 580),
        (DEC_8, "Late", 1, 100, 1 / 3, 100 / 580),
    ],
    reports.biggest_movers: [
        (DEC_5, 1, "lost", DEC_4, 130, 80, -50),
        (DEC_8, 1, "d0", DEC_4, 40, 100, 60),
    ],
    reports.win_rate_by_stage: [
        ("Early", 2, 1, 0.5),
        ("Late", 1, 0, 0),
        ("Closed Won", 1, 1, 1),
        ("Closed Lost", 1, 0, 0),
    ],
    reports.stage_transitions: [
        ("Early", "Closed Won", 1, 1, 50),
        ("Early", "Late", 1, 1, -50),
        ("Late", "Closed Lost", 1, 1, 0),
        (None, "Late", 1, 1, 60),
    ],
    reports.open_amount_bridge: [
        (DEC_5, DEC_4, 470, 0, 0, 0, 0, 40, 430),
        (DEC_8, DEC_5, 430, 100, 0, 350, 80, 0, 100),
    ],
    audits.pull_audit: [
        (january(10), 4, 0, 4, 0, 0, 0, 0),
        (january(11), 8, 1, 2, 2, 1, 1, 2),
    ],
    audits.lookback_coverage: [(0, 9, 3, 3), (10, 9, 3, 2)],
    audits.row_reconciliation: [(12, 1, 2, 2, 7)],
    audits.incremental_rebuild_drift: [
        ("stale", "ahead", january(8), january(7)),
        ("deleted", "lingering", january(5), None),
        ("just", "missing", None, TEN_MINUTES_LATE),
        ("late", "missing", None, LATER),
    ],
    audits.cast_failure_profile: [
        ("createddate", 3, 2, 2 / 3, "a"),
        ("isdeleted", 1, 0, 0, None),
        ("lastmodifieddate", 0, 0, 0, None),
        ("systemmodstamp", 12, 0, 0, None),
    ],
    audits.field_fill_drift: [
        (january(10), "email", 4, 4, 1, None, False),
        (january(11), "email", 8, 4, 0.5, 1, False),
        (january(10), "phone", 4, 3, 0.75, None, False),
        (january(11), "phone", 8, 1, 0.125, 0.75, True),
    ],
}
# The first two limits fall between tied rows, which exercises tie-breaking.
ARGUMENTS = {
    reports.top_accounts: [1],
    reports.biggest_movers: [1],
    audits.lookback_coverage: [(0, 10)],
}
VIEWS = {
    reports.open_opportunities: lambda df: df.select("opportunity_id", "amount"),
    audits.field_fill_drift: lambda df: df.filter("column_name IN ('email', 'phone')"),
}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    def to_records(table, factory=dict):
        return [factory(**dict(zip(table[0], row, strict=True))) for row in table[1:]]

    to_raw_rows = partial(to_records, factory=partial(raw_row, None, 5, 6))
    ignored_rows = [
        raw_row("d0", 4, 7, amount="999"),
        raw_row("deleted", amount="999", isdeleted="1"),
    ]
    return write_archive(
        tmp_path_factory.mktemp("by_hand"),
        landed_accounts=to_raw_rows(ACCOUNTS),
        landed_contacts=CONTACTS,
        landed_opportunities=to_raw_rows(OPPORTUNITIES) + ignored_rows,
        opportunity_snapshots=to_records(HISTORY),
    )


def _normalize_rows(rows):
    def normalize_value(value):
        return (
            round(float(value), 9)
            if isinstance(value, int | float | Decimal)
            else value
        )

    return sorted(tuple(str(normalize_value(value)) for value in row) for row in rows)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, archive, query):
    df = query(spark, archive, *ARGUMENTS.get(query, ()))
    if "sf_object" in df.columns:
        df = df.filter("sf_object = 'Contact'").drop("sf_object")
    assert _normalize_rows(
        collect_tuples(VIEWS[query](df) if query in VIEWS else df)
    ) == _normalize_rows(EXPECTED[query])
