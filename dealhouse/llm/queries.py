"""Predefined queries over a corpus folder with ``documents``, ``pages`` and ``benchmark`` tables.

Each query applies one operator to a full table and returns digests in place of large outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.decontamination import find_contamination
from dealhouse.llm.documents import read_table, text_or_empty
from dealhouse.llm.exact_dedup import DigestIndex, deduplicate
from dealhouse.llm.insults import get_corpus_insults
from dealhouse.llm.language import identify_language, train_language_model
from dealhouse.llm.line_dedup import remove_repeated_lines
from dealhouse.llm.packing import pack_documents
from dealhouse.llm.quality import score_quality, train_quality_model
from dealhouse.llm.sharding import assign_shards
from dealhouse.llm.simhash import find_near_duplicate_groups
from dealhouse.llm.substring_dedup import remove_repeated_strings
from dealhouse.llm.suffix_index import SuffixIndex
from dealhouse.llm.tokens import get_default_tokenizer_path
from dealhouse.llm.url_filter import classify_urls
from dealhouse.session import create_small_df
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import get_checkpoint_dir

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _create_index_folder(spark: SparkSession) -> str:
    return Files(spark).new_folder(get_checkpoint_dir(spark))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score and classify each document with a quality model trained on the same corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    insults = get_corpus_insults(spark, docs, corpus_dir)
    return score_quality(docs, train_quality_model(docs), insults=insults)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's host and path, with the verdict of the longest match in ``URL_RULES``."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, corpus_dir, "pages"), rules)


def repeated_strings(
    spark: SparkSession, corpus_dir: str, n_batches: int = 4
) -> DataFrame:
    """Return per-document stats for 200-byte substring deduplication, indexing in batches."""
    docs = read_table(spark, corpus_dir, "documents")
    index = SuffixIndex(spark, _create_index_folder(spark), length=200)
    for batch_id in range(n_batches):
        index.add(
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)) == batch_id)
        )
    return remove_repeated_strings(docs, index).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), 3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the ids and holding out the rest."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")
    return identify_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text, keeping only the first occurrence of each 3-line window."""
    return remove_repeated_lines(
        read_table(spark, corpus_dir, "documents"), width=3
    ).drop("row")


def exact_duplicates(spark: SparkSession, corpus_dir: str, steps: int = 2) -> DataFrame:
    """Map each document to the one retained for its text, building a new index incrementally."""
    index = DigestIndex(spark, _create_index_folder(spark))
    results = deduplicate(read_table(spark, corpus_dir, "documents"), index, steps)
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_shards(
    spark: SparkSession, corpus_dir: str, shards: int = 24
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    record = F.struct("doc_id", F.crc32(text_or_empty()).alias("text_crc32"))
    docs = read_table(spark, corpus_dir, "documents")
    return assign_shards(docs, shards=shards, record=record).selectExpr(
        "record.doc_id",
        "size",
        "record.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each piece's position."""
    docs = read_table(spark, corpus_dir, "documents")
    pieces = pack_documents(docs, get_default_tokenizer_path(), capacity=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's 5-word shingles."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, shingle_words=5, threshold=0.8)
