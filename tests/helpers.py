"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import Entity
from dealhouse.operators.skew import HOT_KEY_ROWS_SETTING
from dealhouse.session import create_small_df
from dealhouse.storage.scratch import materialize
from tests.awkward import SCHEMAS

# Disable automatic broadcast joins and lower the hot key threshold to a few rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "5",
}


def utc(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def january(day: int) -> datetime:
    """Return midnight UTC on the given day of January 2024."""
    return datetime(2024, 1, day, tzinfo=UTC)


def raw_row(
    record: str | None, changed: int | None = 1, pulled: int = 2, **fields: str
) -> dict:
    """Build a raw row modified on day ``changed`` and extracted on day ``pulled`` of Jan 2024."""
    return {
        "id": record,
        "systemmodstamp": january(changed).isoformat() if changed else None,
        "extracted_at": january(pulled),
        "dag_run_id": f"run {pulled}",
        **fields,
    }


def create_raw_df(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    """Create a DataFrame with the entity's raw schema. Missing fields are null."""
    columns = [*entity.raw_columns, "extracted_at", "dag_run_id"]
    return create_small_df(
        spark, ([row.get(c) for c in columns] for row in rows), entity.raw_schema
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match ``expected``, ignoring order but counting duplicates."""
    assert Counter(collect_tuples(actual)) == Counter(expected)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against an archive's tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order, with a tolerance for floats."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]

    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(collect_tuples(table), key=sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the full physical plan. The output of ``explain`` cannot be captured per thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def local_path(url: str) -> Path:
    """Convert a ``file:`` URL to a local path."""
    return Path(urlparse(url).path)


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext
    group_id = uuid4().hex
    context.setJobGroup(group_id, "measured")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return list(map(context._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def count_rows_shuffled_and_written(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and count the rows its Spark jobs shuffle and the rows they write to files."""
    stages = _capture_stages(spark, action)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.outputRecords() for s in stages
    )


def generate_raw_rows(
    spark: SparkSession, entity: Entity, num_rows: int, day: int
) -> DataFrame:
    """Materialize raw rows with ids from 0, modified a second apart, extracted on Jan ``day``."""
    modstamp_sql = (
        f"timestamp_ntz'2024-01-{day:02} 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    df = spark.range(num_rows, numPartitions=2).select(
        F.expr("string(id) AS id"),
        F.expr(f"sha2(string(id * {day}), 256) AS name"),
        F.expr(f"string({modstamp_sql}) AS systemmodstamp"),
        F.lit(january(day)).alias("extracted_at"),
    )
    return materialize(
        create_raw_df(spark, entity).unionByName(df, allowMissingColumns=True)
    )
