"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last preserve the input columns, including any extra ones, and every stage
accepts an empty DataFrame. Null ids are treated like any other id.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.decontamination import drop_contaminated
from dealhouse.llm.documents import read_table, reduce_disk_usage
from dealhouse.llm.insults import get_corpus_insults
from dealhouse.llm.line_dedup import remove_repeated_lines
from dealhouse.llm.packing import pack_documents
from dealhouse.llm.quality import drop_low_quality, train_quality_model
from dealhouse.llm.simhash import drop_near_duplicates
from dealhouse.llm.tokens import get_default_tokenizer_path
from dealhouse.storage.scratch import held, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop low-quality, null and empty texts.

    Also drops abusive texts, using ``get_corpus_insults``. Duplicate rows get the same result.
    """
    insults = get_corpus_insults(spark, docs, corpus_dir)
    return drop_low_quality(docs, train_quality_model(docs), insults=insults)


def deduplicate_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left blank.

    If present, ``n_chars`` is recomputed for modified texts. Texts that were already null or blank
    are kept, and duplicate rows get the same result.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        remove_repeated_lines(docs, width=3)
        .filter(r"n_removed = 0 OR text RLIKE '\\S'")
        .select(
            F.when(F.col("n_removed") > 0, updated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Duplicate rows collapse to one, and all null or blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``corpus_dir``.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(
        docs, read_table(spark, corpus_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with token ids and CRC32.

    Every row is packed; a null or empty text yields only the EOS token.
    """
    segments = pack_documents(
        docs, get_default_tokenizer_path(), capacity=2048, end_id=1
    )
    return segments.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in ``corpus_dir``.

    Each stage's output is materialized to shared storage and deleted as soon as the next stage's
    output is written.
    """
    docs = read_table(spark, corpus_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with reduce_disk_usage(spark), ExitStack() as cleanup_stack:
        for _, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs, _ = cleanup_stack.enter_context(
                    held(stage(spark, docs, corpus_dir))
                )
        return materialize(final_stage(spark, docs, corpus_dir))
