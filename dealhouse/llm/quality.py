"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document, a label model estimates their accuracies,
and its posteriors train a linear scorer on hashed features. The scorer also covers documents on
which all labelling functions abstain.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.blocks import (
    Batches,
    slice_by_bytes,
    map_batches,
    share_library,
    split_batches,
)
from dealhouse.llm.documents import text_or_empty
from dealhouse.llm.insults import INSULTS, are_abusive
from dealhouse.llm.weak_labels import ABSTAIN, LabelModel, fit_label_model, sigmoid
from dealhouse.llm.word_features import FEATURE_BITS, TEXT_METRICS, Words
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import held

# SQL expressions over ``Words.measures``: 1 votes good, -1 votes bad and null abstains.
LABELING_FUNCTIONS = {
    "prose": "CASE WHEN plain >= 0.8 THEN 1 WHEN plain < 0.6 THEN -1 END",
    "sentences": "CASE WHEN closing > 0.02 AND plain >= 0.6 THEN 1"
    " WHEN closing = 0 AND words > 50 THEN -1 END",
    "tidiness": "CASE WHEN words > 0 AND symbolic + letterless + echoed + stale < 0.1 THEN 1 END",
    "symbols": "CASE WHEN symbolic > 0.2 THEN -1 END",
    "capitals": "CASE WHEN shouted > 0.4 THEN -1 END",
    "non_words": "CASE WHEN letterless > 0.3 THEN -1 END",
    "stutter": "CASE WHEN echoed > 0.25 THEN -1 END",
    "repetition": "CASE WHEN stale > 0.5 THEN -1 END",
}

_TEXTS_PER_SHARD = 2_000
_NUM_ITERATIONS = 200
_REG_PARAM = 1e-5
# The intercept is stored after the hashed feature weights.
_INTERCEPT_INDEX = 2**FEATURE_BITS


def _compute_text_metrics(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"draw": batch["draw"], **Words(batch["text"]).measures()}
        )


def _compute_feature_frequencies(batches: Batches) -> Batches:
    """Encode each text as a sparse vector of the fraction of its words that have each feature."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        keys = np.concatenate(
            [words.row << FEATURE_BITS | indices for indices in words.features()]
        )
        keys, counts = np.unique(keys, return_counts=True)
        rows = keys >> FEATURE_BITS
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield (
            batch.drop_columns("text")
            .append_column(
                "features", pa.ListArray.from_arrays(offsets, keys % _INTERCEPT_INDEX)
            )
            .append_column(
                "shares", pa.ListArray.from_arrays(offsets, counts / words.counts[rows])
            )
        )


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit logistic regression on soft labels using Nesterov accelerated gradient descent."""
    shard = shard.sort_by("draw")
    labels = shard["posterior"].to_numpy()
    row_ids = np.arange(len(labels))
    rows = np.append(
        np.repeat(row_ids, pc.list_value_length(shard["features"])), row_ids
    )
    values = np.append(pc.list_flatten(shard["shares"]), np.ones(len(row_ids)))
    hashes = np.append(
        pc.list_flatten(shard["features"]), np.full(len(row_ids), _INTERCEPT_INDEX)
    )
    features, columns = np.unique(hashes, return_inverse=True)

    # A feature vector's squared norm is at most 4, so a step size of 1 is safe for logistic loss.
    weights = lookahead = np.zeros(len(features))
    for step in range(_NUM_ITERATIONS):
        errors = (
            sigmoid(np.bincount(rows, lookahead[columns] * values)) - labels
        ) / len(labels)
        updated = (
            lookahead
            - np.bincount(columns, errors[rows] * values)
            - _REG_PARAM * lookahead
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return pa.table({"feature": features, "weight": weights * len(labels)})


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the weights of the scorer trained on its posteriors."""

    labellers: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, str] = LABELING_FUNCTIONS,
    sample_size: int = 8_000,
) -> QualityModel:
    """Train a quality model on the ``text`` of unlabelled documents.

    The labelling functions vote on all distinct texts, so duplicates count once. The scorer is
    fitted on at most ``sample_size`` texts, sampled by hash: tasks fit shards of about 2,000 texts,
    and their weights are averaged. With no training texts, the model always predicts 0.5.
    """
    texts = docs.select(
        F.xxhash64(text_or_empty()).alias("draw"), text_or_empty().alias("text")
    )
    metrics_schema = ", ".join(f"{name} double" for name in TEXT_METRICS)
    votes = map_batches(
        texts, _compute_text_metrics, f"draw long, words long, {metrics_schema}"
    ).select(
        "draw",
        *(
            F.coalesce(F.expr(rule), F.lit(ABSTAIN)).alias(name)
            for name, rule in labellers.items()
        ),
    )
    with held(votes.distinct()) as (votes, _):
        label_model = fit_label_model(votes.drop("draw"))
        labels = votes.select("draw", label_model.posterior().alias("posterior"))
        sampled_labels = labels.orderBy("draw").limit(sample_size)
        with held(sampled_labels, size=F.count("*"), last=F.max("draw")) as (
            labels,
            stats,
        ):
            weights = np.zeros(_INTERCEPT_INDEX + 1)
            if stats["size"]:
                sampled_texts = texts.filter(F.col("draw") <= stats["last"]).distinct()
                features, weight_sums = _fit_scorer(
                    lookup_join(sampled_texts, labels, ["draw"]), stats["size"]
                )
                weights[features] = weight_sums / stats["size"]
    return QualityModel(label_model, weights)


def _fit_scorer(labelled: DataFrame, sample_size: int) -> tuple[np.ndarray, np.ndarray]:
    schema = "draw long, posterior double, features array<long>, shares array<double>"
    weight_sums = (
        map_batches(labelled, _compute_feature_frequencies, schema)
        .withColumn(
            "shard", F.pmod("draw", F.lit(math.ceil(sample_size / _TEXTS_PER_SHARD)))
        )
        .groupBy("shard")
        .applyInArrow(_fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum("weight"))
        .toArrow()
    )
    return weight_sums[0].to_numpy(), weight_sums[1].to_numpy()


def _predict_quality(
    spark: SparkSession, model: QualityModel, insults: Sequence[str]
) -> Column:
    """Return a struct column with the quality ``score`` and ``abusive`` flag for ``text``."""
    share_library(spark)
    broadcast_params = spark.sparkContext.broadcast((model.weights, tuple(insults)))

    def predict_batch(texts: pa.Array) -> pa.Array:
        (weights, blocklist), words = broadcast_params.value, Words(texts)
        logits = weights[_INTERCEPT_INDEX] + words.mean(
            sum(weights[indices] for indices in words.features())
        )
        score = np.where(words.counts > 0, sigmoid(logits), 0)
        return pa.StructArray.from_arrays(
            [score, are_abusive(texts, blocklist)], ["score", "abusive"]
        )

    @F.arrow_udf("score double, abusive boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_batch(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return predict_udf(text_or_empty())


def _passes_quality_filter(prediction: Column, threshold: float) -> Column:
    return (prediction["score"] >= threshold) & ~prediction["abusive"]


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``abusive`` and ``keep`` per input row, without a shuffle.

    ``score`` is the probability that the full text is well-formed prose; it is 0 for a text that
    is null or has no words. Regardless of its score, a text is ``abusive`` if it contains two or
    more of the ``insults``, and at least one per 500 words. ``keep`` is true if the score is at
    least ``threshold`` and the text is not abusive. Rows are scored independently, so duplicates
    and null ids are allowed.
    """
    scored = docs.select(
        "doc_id", _predict_quality(docs.sparkSession, model, insults).alias("judged")
    )
    return scored.select(
        "doc_id",
        "judged.*",
        _passes_quality_filter(F.col("judged"), threshold).alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``keep``, preserving all input columns."""
    return docs.filter(
        _passes_quality_filter(
            _predict_quality(docs.sparkSession, model, insults), threshold
        )
    )
