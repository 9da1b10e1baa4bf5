"""Run a streaming job over static tables for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dealhouse.operators.sizes import repartition_if_small
from dealhouse.session import run_concurrently, union_all
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import get_checkpoint_dir

# A time span may have only a few files. Small row groups let Spark split them across many tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    tables: Sequence[DataFrame],
    arrival_column: str,
    build_writer: Callable[..., DataStreamWriter],
    num_spans: int = 3,
) -> None:
    """Replay all rows of ``tables`` through ``build_writer``, which takes one stream per table.

    The time range of the non-null ``arrival_column`` is split into equal spans, and the rows are
    written once to files partitioned by span. For each span in order, the files are moved into the
    stream's source directory and the query is restarted from its checkpoint.
    """
    spark = tables[0].sparkSession
    arrival_seconds = F.unix_seconds(arrival_column)
    arrival_times = union_all(
        table.select(arrival_seconds.alias("at")) for table in tables
    )
    start, end = (
        value or 0 for value in arrival_times.agg(F.min("at"), F.max("at")).first()
    )
    span = F.floor((arrival_seconds - start) * num_spans / (end - start + 1))

    files = Files(spark)
    sources = {files.new_folder(get_checkpoint_dir(spark)): table for table in tables}

    def prepare_stream(path: str) -> DataFrame:
        df = repartition_if_small(sources[path]).withColumn("span", span)
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("span").parquet(f"{path}/due")
        files.make_folder(f"{path}/arrived")
        reader = spark.readStream.schema(sources[path].schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{path}/arrived")

    try:
        streams = run_concurrently(spark, prepare_stream, sources)
        for span_id in range(num_spans):
            for path in sources:
                if (partition := f"span={span_id}") in files.names(f"{path}/due"):
                    files.move(f"{path}/due/{partition}", f"{path}/arrived/{span_id}")
                elif span_id == 0:
                    # The first batch creates the job's output, so provide one even if it is empty.
                    sources[path].filter(F.lit(False)).write.parquet(
                        f"{path}/arrived/{span_id}"
                    )
            run_available_now(build_writer(*streams))
    finally:
        for path in sources:
            files.discard(path)
