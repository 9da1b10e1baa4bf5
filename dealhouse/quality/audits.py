"""Audits of the retained extracts: what each one contained, and what incremental loading missed.

Functions that take ``records_df`` expect the schema of ``models.staging.union_raw_records``.
Windows run over aggregates with one row per extract and object or record, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealhouse.functions.instants import subtract_duration, instant, to_micros
from dealhouse.operators.increments import MIN_CHANGE_TIME, WATERMARK_OVERLAP
from dealhouse.operators.skew import key_hash, lookup_join
from dealhouse.operators.versions import window_by_key
from dealhouse.storage.scratch import materialize

_EXTRACT_KEYS = ("sf_object", "extracted_at")


def _prior_extracts_window(window: WindowSpec) -> WindowSpec:
    return window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)


def _get_prior_max_change_times(records_df: DataFrame) -> DataFrame:
    """Return, per extract, the max change time of its object's prior extracts as ``reached``."""
    max_changes_df = records_df.groupBy(*_EXTRACT_KEYS).agg(
        F.max("changed_at").alias("newest")
    )
    prior_max = F.max("newest").over(
        _prior_extracts_window(Window.partitionBy("sf_object"))
    )
    return materialize(
        max_changes_df.select(*_EXTRACT_KEYS, prior_max.alias("reached"))
    )


def audit_extracts(records_df: DataFrame) -> DataFrame:
    """Count the new, changed, redelivered and stale ids in each extract.

    ``late_rows`` counts rows whose change time precedes the latest change of prior extracts by
    more than the watermark overlap, so a watermark filter should have skipped them.
    """
    per_id_df = (
        lookup_join(records_df, _get_prior_max_change_times(records_df), _EXTRACT_KEYS)
        .groupBy(*_EXTRACT_KEYS, "id")
        .agg(
            F.expr("count(*) AS size"),
            F.count_if(
                F.col("changed_at") < subtract_duration("reached", WATERMARK_OVERLAP)
            ).alias("late"),
            F.expr("max(changed_at) AS newest"),
        )
    )
    prior_window = _prior_extracts_window(window_by_key("id", "sf_object"))
    with_prior_df = per_id_df.withColumns(
        {
            "pulls_before": F.count("size").over(prior_window),
            "known": F.max("newest").over(prior_window),
        }
    )
    status_sql = """
        CASE WHEN id IS NULL THEN NULL
             WHEN pulls_before = 0 THEN 'new'
             WHEN newest <=> known THEN 'redelivered'
             WHEN known IS NULL OR newest > known THEN 'changed'
             ELSE 'stale' END
    """
    statuses = ("new", "changed", "redelivered", "stale")
    return (
        with_prior_df.withColumn("verdict", F.expr(status_sql))
        .groupBy(*_EXTRACT_KEYS)
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("sum(if(id IS NULL, size, 0)) AS null_id_rows"),
            *(
                F.expr(f"count_if(verdict = '{status}') AS {status}_ids")
                for status in statuses
            ),
            F.expr("sum(late) AS late_rows"),
        )
    )


def audit_lookback_coverage(
    records_df: DataFrame, lookback_minutes: Sequence[int]
) -> DataFrame:
    """Count the versions a merge would still have missed, per object and lookback duration.

    A version is late if it first arrived after a newer change to any record. It is missed if that
    lag exceeds the lookback. Choose the shortest lookback with an acceptable number of misses.
    """
    first_seen_df = (
        records_df.filter("id IS NOT NULL")
        .groupBy("sf_object", "id", "changed_at")
        .agg(F.min("extracted_at").alias("extracted_at"))
    )
    lag_micros = F.unix_micros("reached") - F.unix_micros("changed_at")
    coverage_metrics = [
        F.struct(
            F.lit(minutes).alias("lookback_minutes"),
            F.count("changed_at").alias("versions"),
            F.count_if(lag_micros > 0).alias("late_versions"),
            F.count_if(lag_micros > to_micros(timedelta(minutes=minutes))).alias(
                "missed_versions"
            ),
        )
        for minutes in lookback_minutes
    ]
    return (
        lookup_join(
            first_seen_df,
            _get_prior_max_change_times(records_df),
            _EXTRACT_KEYS,
            skewed_like=records_df,
        )
        .groupBy("sf_object")
        .agg(F.array(*coverage_metrics).alias("outcomes"))
        .select("sf_object", F.inline("outcomes"))
    )


def reconcile_rows(records_df: DataFrame) -> DataFrame:
    """Reconcile each object's extracted row count with a full rebuild of current state.

    Every row is counted as deleted, a duplicate of a non-deleted version, superseded or current.
    """
    per_id_df = (
        records_df.groupBy("sf_object", "id", "changed_at")
        .agg(F.expr("count(*) AS size"), F.expr("count_if(is_live) AS live"))
        .groupBy("sf_object", "id")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(live) AS live"),
            F.expr("count_if(live > 0) AS versions"),
        )
    )
    return per_id_df.groupBy("sf_object").agg(
        F.expr("sum(size) AS delivered_rows"),
        F.expr("sum(size - live) AS deleted_rows"),
        F.expr("sum(live - versions) AS repeated_rows"),
        F.expr("sum(greatest(versions - 1, 0)) AS superseded_rows"),
        F.expr("count_if(versions > 0) AS current_rows"),
    )


def find_incremental_drift(records_df: DataFrame) -> DataFrame:
    """Return the records that differ between merging after every extract and a full rebuild.

    The merges are not replayed. A merge reads rows at or after the state's max change time, which
    is the latest non-deleted change of all prior extracts, so each lower bound is known in advance.
    """
    keyed_df = records_df.filter("id IS NOT NULL").withColumn(
        "live_at", F.when(F.col("is_live"), F.col("changed_at"))
    )
    max_changes_df = records_df.groupBy(*_EXTRACT_KEYS).agg(
        F.expr("max(changed_at) FILTER (WHERE is_live AND id IS NOT NULL) AS newest")
    )
    prior_window = _prior_extracts_window(Window.partitionBy("sf_object"))
    initial_bound = F.coalesce(
        F.first("newest").over(prior_window), instant(MIN_CHANGE_TIME)
    )
    lower_bound = F.greatest(initial_bound, F.max("newest").over(prior_window))
    has_prior_extract = F.count("extracted_at").over(prior_window) > 0
    bounds_df = materialize(
        max_changes_df.select(
            *_EXTRACT_KEYS, F.when(has_prior_extract, lower_bound).alias("bound")
        )
    )
    states_df = (
        lookup_join(keyed_df, bounds_df, _EXTRACT_KEYS)
        .withColumn(
            "merged",
            F.expr("is_live AND (bound IS NULL OR changed_at >= bound) IS TRUE"),
        )
        .groupBy(key_hash(["id"]), "sf_object", "id")
        .agg(
            F.expr("bool_or(merged) AS in_incremental"),
            F.expr("max(changed_at) FILTER (WHERE merged) AS incremental_stamp"),
            F.expr("max(struct(extracted_at, is_live, live_at)) AS rebuilt"),
        )
    )
    drift_sql = """
        CASE WHEN rebuilt.is_live AND NOT in_incremental THEN 'missing'
             WHEN in_incremental AND NOT rebuilt.is_live THEN 'lingering'
             WHEN incremental_stamp <=> rebuilt.live_at THEN NULL
             WHEN incremental_stamp IS NULL OR incremental_stamp < rebuilt.live_at THEN 'behind'
             ELSE 'ahead' END AS drift
    """
    return states_df.selectExpr(
        "sf_object",
        "id",
        drift_sql,
        "incremental_stamp",
        "rebuilt.live_at AS rebuilt_stamp",
    ).filter("drift IS NOT NULL")


def build_watermark_history(
    records_df: DataFrame, source_objects: Sequence[str]
) -> DataFrame:
    """Return each object's watermark after every run, flagging runs that moved it backwards."""
    batches_df = records_df.groupBy("dag_run_id", "sf_object").agg(
        F.expr("count(*) AS size"),
        F.expr("max(changed_at) AS newest"),
        F.expr("min(extracted_at) AS started"),
    )
    # Emit a row for every object in every run, even if the run extracted no rows for it.
    runs_df = batches_df.groupBy("dag_run_id").agg(
        F.expr("min(started) AS run_time"),
        F.expr(
            "map_from_entries(collect_list((sf_object, (size, newest)))) AS batches"
        ),
    )
    object_runs_df = runs_df.withColumn(
        "sf_object", F.explode(F.lit(list(source_objects)))
    ).selectExpr(
        "sf_object",
        "dag_run_id",
        "run_time",
        "coalesce(batches[sf_object].size, 0) AS batch_rows",
        "batches[sf_object].newest AS watermark",
    )
    run_window = Window.partitionBy("sf_object").orderBy("run_time", "dag_run_id")
    forward_filled_watermark = F.coalesce(
        F.last("watermark", ignorenulls=True).over(run_window),
        F.first("run_time").over(run_window),
    )
    moved_back = F.col("watermark") < F.lag("watermark").over(run_window)
    return object_runs_df.withColumn("watermark", forward_filled_watermark).withColumn(
        "moved_back", F.coalesce(moved_back, F.lit(False))
    )
