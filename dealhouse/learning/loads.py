"""Anomaly detection for the extracts of each source object.

Each metric's baseline is its median over the object's extracts, and its spread is estimated from
the median absolute deviation (MAD), so the initial full load and other outliers do not distort
the baseline. The results are informational and never fail a run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT, CONTACT, OPPORTUNITY, Entity
from dealhouse.functions.casts import BOOLEAN, TEXT
from dealhouse.operators.sizes import repartition_if_small
from dealhouse.quality.suite import Severity
from dealhouse.session import run_concurrently, union_all
from dealhouse.storage.scratch import materialize

# Raw columns whose value distributions are monitored.
PICKLISTS = {
    ACCOUNT: ("type", "industry"),
    CONTACT: ("leadsource", "department"),
    OPPORTUNITY: ("stagename", "type", "leadsource"),
}

_VOLUME_METRIC = "volume"
# Scale factor from MAD to standard deviation for a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bounds on the spread, so very stable feeds do not alert on trivial changes: 5% in volume,
# and about one percentage point in a share.
_MIN_VOLUME_SPREAD = 0.05
_MIN_SHARE_SPREAD = 0.01


def _count_picklist_values(
    raw: DataFrame, columns: Sequence[str], row_counts: Column
) -> DataFrame:
    """Count each picklist value per extract. ``row_counts`` maps each extract to its row count.

    A value is ``rare`` if most extracts lack it. Its absence is then expected and gets no zero-count
    row, so free text in a picklist adds rows only for the extracts that contain it.
    """
    unpivoted = raw.unpivot("extracted_at", list(columns), "name", "value").filter(
        "value IS NOT NULL"
    )
    return (
        unpivoted.groupBy(F.expr("name || ' = ' || value AS metric"), "extracted_at")
        .count()
        .groupBy("metric")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(extracted_at, count))) AS counts"
            )
        )
        .withColumn("sizes", row_counts)
        .selectExpr("*", "2 * size(counts) < size(sizes) AS rare")
        .selectExpr("*", "explode(map_keys(if(rare, counts, sizes))) AS extracted_at")
        .selectExpr(
            "extracted_at",
            "sizes[extracted_at] AS row_count",
            "metric",
            "coalesce(counts[extracted_at], 0) AS count",
            "rare",
        )
    )


def compute_extract_metrics(raw: DataFrame, entity: Entity) -> DataFrame:
    """Compute the ``share`` of each extract's ``row_count`` rows that match each ``metric``.

    Metrics cover populated fields, unparseable values, deletions and every picklist value.
    """
    conditions = {_VOLUME_METRIC: F.lit(True), "deleted": BOOLEAN("isdeleted")}
    conditions |= {
        f"{name} filled": F.expr(f"{name} <> ''") for name in entity.raw_columns
    }
    for _, name, text_type, _ in entity.attributes:
        if text_type is not TEXT:
            conditions[f"{name} unreadable"] = text_type.rejects(name)
    counts = F.array(*(F.count_if(condition) for condition in conditions.values()))
    extracts = materialize(
        repartition_if_small(raw).groupBy("extracted_at").agg(counts.alias("counts"))
    )
    metrics = extracts.select(
        "extracted_at",
        F.col("counts")[0].alias("row_count"),
        F.explode(F.map_from_arrays(F.lit(list(conditions)), "counts")).alias(
            "metric", "count"
        ),
        F.lit(False).alias("rare"),
    )
    if entity in PICKLISTS:
        row_counts = extracts.selectExpr(
            "map_from_entries(collect_list(struct(extracted_at, counts[0])))"
        )
        metrics = metrics.unionByName(
            _count_picklist_values(raw, PICKLISTS[entity], row_counts.scalar())
        )
    return metrics.selectExpr(
        f"'{entity.source_object}' AS sf_object",
        "* EXCEPT (count)",
        "count / row_count AS share",
    )


def detect_anomalous_extracts(
    raw: Mapping[Entity, DataFrame], threshold: float = 5.0
) -> DataFrame:
    """Compute robust z-scores per extract and flag those beyond ``threshold`` as ``is_unusual``.

    ``volume_score`` is signed. ``mix_score`` is the absolute score of the most anomalous share
    metric, ``oddest_metric``, which is reported with its observed and baseline shares.
    """
    spark = next(iter(raw.values())).sparkSession
    metrics = union_all(
        run_concurrently(
            spark, lambda entity: compute_extract_metrics(raw[entity], entity), raw
        )
    )
    is_volume = f"metric = '{_VOLUME_METRIC}'"
    # Variance-stabilizing transforms: sampling variance then depends only on the extract size.
    scaled = metrics.selectExpr(
        "*",
        f"if({is_volume}, ln(row_count), asin(sqrt(share))) AS level",
        f"if({is_volume}, {_MIN_VOLUME_SPREAD}D, {_MIN_SHARE_SPREAD}D) AS least_spread",
    )
    # Each window partition holds one row per extract.
    metric_window = Window.partitionBy("sf_object", "metric")

    def median(value: Column) -> Column:
        return F.when(F.col("rare"), 0).otherwise(F.median(value).over(metric_window))

    mad = median(F.abs(F.col("level") - F.col("usual")))
    standard_error = F.expr(f"if({is_volume}, exp(-usual / 2), 0.5 / sqrt(row_count))")
    spread = F.greatest(mad * _MAD_TO_SIGMA, standard_error, "least_spread")
    scored = scaled.withColumn("usual", median(F.col("level"))).withColumn(
        "score", (F.col("level") - F.col("usual")) / spread
    )
    anomaly_struct = (
        "struct(abs(score) AS score, metric, share, pow(sin(usual), 2) AS usual)"
    )
    return (
        scored.groupBy("sf_object", "extracted_at", "row_count")
        .agg(
            F.expr(f"max(exp(usual)) FILTER (WHERE {is_volume}) AS usual_rows"),
            F.expr(f"max(score) FILTER (WHERE {is_volume}) AS volume_score"),
            F.expr(f"max({anomaly_struct}) FILTER (WHERE NOT {is_volume}) AS oddest"),
        )
        .selectExpr(
            "* EXCEPT (oddest)",
            "oddest.score AS mix_score",
            "oddest.metric AS oddest_metric",
            "oddest.share AS observed_share",
            "oddest.usual AS usual_share",
            f"greatest(abs(volume_score), oddest.score) > {threshold!r}D AS is_unusual",
            f"'{Severity.INFO}' AS severity",
        )
    )
