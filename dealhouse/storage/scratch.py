"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dealhouse.storage.files import Files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``dealhouse`` subdirectory of Spark's checkpoint directory.

    Uses ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory. Only a local session
    may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/dealhouse"


def _write(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    (
        rows.observe(observation, *metric_columns) if metric_columns else rows
    ).write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if metric_columns else {}


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    spark = rows.sparkSession
    return _write(rows, Files(spark).new_folder(get_checkpoint_dir(spark)), metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back, so they are computed once.

    This truncates the lineage like a checkpoint, but preserves column pruning and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    return materialize_with_metrics(rows)[0]


@contextmanager
def held(
    rows: DataFrame, **metrics: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like ``materialize_with_metrics``, but delete the files when the context exits."""
    files = Files(rows.sparkSession)
    path = files.new_folder(get_checkpoint_dir(rows.sparkSession))
    try:
        yield _write(rows, path, metrics)
    finally:
        files.discard(path)
