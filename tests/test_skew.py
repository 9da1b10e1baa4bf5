"""Tests that operators return complete results and keep partitions balanced under data skew."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dealhouse.operators.ordering import (
    with_row_number,
    with_descending_rank,
    summarize_with_median,
)
from dealhouse.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    lookup_join,
    apply_bloom_filter,
    apply_with_hot_key_isolation,
)
from dealhouse.operators.versions import (
    latest_batch_per_key,
    prefilter_latest,
    with_previous_row,
    deduplicate_within_batches,
)
from dealhouse.session import settings, create_small_df
from dealhouse.storage.scratch import materialize
from dealhouse.storage.warehouse import Layer
from tests.helpers import (
    assert_rows,
    january,
    largest_partition_fraction,
    get_physical_plan,
    count_rows_shuffled_and_written,
    collect_tuples,
)


@pytest.fixture
def unassisted(spark):
    """Disable AQE and auto-broadcast so only the operators handle skew; lower the hot key threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        HOT_KEY_ROWS_SETTING: "100",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(6_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
        "id",
        "timestamp_seconds(id * 2) AS at",
    )


@pytest.mark.usefixtures("unassisted")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("row_key", ["id", None])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how, row_key):
    lookup_df = spark.range(3_000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, row_key=row_key)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows(salted_df, collect_tuples(skewed.join(lookup_df, "key", how)))


@pytest.mark.usefixtures("unassisted")
def test_lookup_join_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(3_000).selectExpr("id AS key", "-id AS value")
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(
            lookup_join(skewed, lookup_df, ["key"], row_key="id")
        )
        < 1 / 5
    )
    assert largest_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 1 / 4


@pytest.mark.usefixtures("unassisted")
def test_lookup_join_distributes_exact_duplicates_from_single_file(spark):
    duplicates_df = materialize(
        spark.range(6_000, numPartitions=1).selectExpr("7L AS key")
    )
    joined_df = lookup_join(
        duplicates_df.filter("key > 0"), spark.range(9).toDF("key"), ["key"]
    )
    assert_rows(joined_df, [(7,)] * 6_000)
    assert largest_partition_fraction(joined_df) < 1 / 4


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(9_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "id"
    )
    deduplicated_df = deduplicate_within_batches(df, ["key"])
    assert_rows(
        deduplicated_df, [(n % 3 or None, n) for n in (0, 1, 2, 4_500, 4_501, 4_502)]
    )
    assert "Exchange" not in get_physical_plan(deduplicated_df)


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed):
    def get_join_plan(df, lookup_size: int) -> str:
        return get_physical_plan(
            lookup_join(df, spark.range(lookup_size).toDF("key"), ["key"])
        )

    assert "BroadcastHashJoin" in get_join_plan(skewed, 1_000)
    assert "Broadcast" not in get_join_plan(skewed.filter("key <> 7"), 10**9)
    # Only the list of hot keys is broadcast, not the large lookup table.
    assert "SortMergeJoin" in get_join_plan(skewed, 10**9)


@pytest.mark.usefixtures("unassisted")
def test_latest_batch_of_hot_key_is_complete_and_distributed(skewed):
    df = skewed.withColumn("batch", F.expr("int(id >= 600)"))
    latest_df = latest_batch_per_key(df, "key", "batch")
    assert_rows(latest_df, collect_tuples(df.filter("NOT (key <=> 7 AND batch = 0)")))
    assert largest_partition_fraction(latest_df) < 1 / 4


@pytest.mark.usefixtures("unassisted")
def test_previous_rows_of_hot_key_are_found_across_partitions(skewed):
    def add_previous_row(df, hot):
        return with_previous_row(df, "key", "at", ["id"], hot)

    isolated_df = apply_with_hot_key_isolation(skewed, "key", add_previous_row)
    baseline_df = add_previous_row(skewed, False)
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert_rows(
        isolated_df.selectExpr("id", "previous.id AS before"),
        collect_tuples(baseline_df.selectExpr("id", "previous.id AS before")),
    )
    assert (
        largest_partition_fraction(isolated_df)
        < 0.3
        < largest_partition_fraction(baseline_df)
    )


def test_with_previous_row_handles_single_row_time_slices_and_nulls(spark):
    seconds = [0, 59, 60, 200, 201, 202, 500]
    values = [None, 1, None, 3, None, 5, 6]
    rows = [
        ("k", january(1) + timedelta(seconds=s), v) for s, v in zip(seconds, values)
    ]
    df = create_small_df(spark, rows, "key string, at timestamp, value int")
    result_df = with_previous_row(df, "key", "at", ["value"], hot=True)
    assert [row.previous for row in result_df.orderBy("at").collect()] == [
        None,
        *zip(values[:-1]),
    ]


@pytest.mark.usefixtures("unassisted")
def test_row_numbering_is_gapless_and_splits_ties_across_partitions(skewed):
    result_df = with_row_number(skewed.select("key"), ["key"], "place")
    row_numbers, keys = zip(*sorted(collect_tuples(result_df.select("place", "key"))))
    assert row_numbers == tuple(range(1, 6_001))
    assert list(keys) == sorted(keys, key=lambda key: -1 if key is None else key)
    assert (
        result_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 1_500
    )


@pytest.mark.usefixtures("unassisted")
def test_equal_values_share_a_rank(skewed):
    df = skewed.selectExpr("coalesce(key, 0) AS key")
    values = sorted((key for key, in collect_tuples(df)), reverse=True)
    ranks = {key: values.index(key) + 1 for key in set(values)}
    assert_rows(
        with_descending_rank(df, "key", "rank"), [(key, ranks[key]) for key in values]
    )


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "far apart": [-(10**15), 10**15 + 2],
        "one bin": [10**9 + n for n in range(100)],
        "ties": [0] * 50 + [1] * 50,
        None: [rng.randrange(-50, 10**6) for _ in range(1_001)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    summary_df = summarize_with_median(
        create_small_df(spark, rows, "name string, n bigint"), "name", "n"
    )
    assert {name: tuple(stats) for name, *stats in collect_tuples(summary_df)} == {
        name: (len(v), pytest.approx(statistics.mean(v)), statistics.median(v), max(v))
        for name, v in groups.items()
    }


def test_all_hot_keys_are_split_regardless_of_key_count(spark):
    df = spark.range(1_500 * 20 + 900).selectExpr(
        "if(id < 30000, id % 1500, id) AS key"
    )
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "5", "spark.sql.shuffle.partitions": "1000"}
    ):
        hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.keys() == {
        row[0] for row in spark.range(1_500).select(F.xxhash64("id")).collect()
    }
    assert min(hot_keys.values()) > 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    matches = set(
        collect_tuples(
            apply_bloom_filter(df, df.filter("key IS NULL OR key < 5000"), ["key"])
        )
    )
    assert {(None,), *zip(range(1, 5_000))} <= matches and len(matches) < 5_050


@pytest.mark.usefixtures("as_if_large")
def test_superseded_rows_are_dropped_before_the_shuffle(spark, warehouse):
    range_df = spark.range(40_000, numPartitions=1)
    batches_df = materialize(
        range_df.selectExpr("nullif(id % 400, 0) AS key", "id DIV 400 AS batch")
    )
    table = warehouse.table(Layer.RAW, "standing")
    shuffled_count, _ = count_rows_shuffled_and_written(
        spark,
        lambda: table.replace(latest_batch_per_key(batches_df, "key", "batch"), "key"),
    )
    null_key_rows = [(None, batch) for batch in range(100)]
    assert_rows(table.read(), [(key, 99) for key in range(1, 400)] + null_key_rows)
    assert shuffled_count < 10_000


def test_latest_batch_per_key_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("dealhouse.operators.skew._SCREEN_WORDS", 1)
    batches_df = spark.range(3_000).selectExpr(
        "id % 1000 AS key", "id DIV 1000 AS batch"
    )
    assert_rows(
        latest_batch_per_key(batches_df, "key", "batch"),
        [(key, 2) for key in range(1_000)],
    )


def test_undersized_bloom_filter_still_drops_most_superseded_rows(spark, monkeypatch):
    monkeypatch.setattr("dealhouse.operators.skew._SCREEN_WORDS", 250)
    batches_df = spark.range(16_000).selectExpr(
        "id % 4000 AS key", "id DIV 4000 AS batch"
    )
    filtered_df = prefilter_latest(batches_df, "key", F.col("batch"))
    assert_rows(filtered_df.filter("batch = 3"), [(key, 3) for key in range(4_000)])
    assert filtered_df.filter("batch < 3").count() < 0.08 * 12_000
