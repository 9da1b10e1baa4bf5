"""URL allowlists and blocklists, matched by an equi-join on short hash prefixes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealhouse.llm.documents import evaluate_once
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_digest(df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", F.sha2("expression", 256))
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return hashed.withColumn("prefix", prefix)


def _collect_rule_lengths(rules: DataFrame) -> Row:
    """Validate the rules and collect their distinct host label counts and path lengths.

    The number of distinct values is bounded by the length of the longest rule.
    """
    rule_lengths = rules.agg(
        F.expr("collect_set(size(split(host, '[.]'))) AS labels"),
        F.expr("collect_set(if(endswith(path, '/'), length(path), NULL)) AS folders"),
        F.expr("collect_set(if(endswith(path, '/'), NULL, length(path))) AS stems"),
        F.expr(
            "count_if(verdict NOT IN ('allow', 'block') OR left(path, 1) NOT IN ('', '/')) bad"
        ),
    ).first()
    if rule_lengths.bad:
        raise ValueError(
            "a rule needs the verdict allow or block, and a path that starts with /"
        )
    return rule_lengths


def _build_lookup_expressions(host: Column, path: Column, rule_lengths: Row) -> Column:
    """Build all host suffix and path prefix combinations, limited to lengths used by the rules."""
    label_counts, dir_lengths, stem_lengths = (
        F.lit(sorted(rule_lengths[name])).cast("array<int>")
        for name in ("labels", "folders", "stems")
    )
    suffixes = F.array_distinct(
        F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", host, F.lit("."), -n),
        )
    )
    prefix_lengths = F.concat(
        F.filter(dir_lengths, lambda n: F.substring(path, n, 1) == "/"),
        F.filter(stem_lengths, lambda n: n <= F.length(path)),
    )
    return evaluate_once(
        F.transform(prefix_lengths, lambda n: F.left(path, n)),
        lambda prefixes: F.flatten(
            F.transform(
                suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))
            )
        ),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Classify pages by ``url``; return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), and may be of any
    size. A rule matches its host and all subdomains if the URL's path starts with the rule's path.
    The longest rule takes precedence, with ties broken by the longer host, then by ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Rules without a host or a verdict
    are ignored, and a null path is treated as empty.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path continues to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. Every input row produces one output row, including duplicates and null IDs.

    Each URL is expanded into host-suffix and path-prefix expressions. These are joined to the rules
    on the first ``prefix_bytes`` (1 to 7) of their SHA-256, and each match is verified against the
    full digest. Hot keys shared by many URLs, such as ``com/``, are salted.
    """
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    rule_lengths = _collect_rule_lengths(rules)
    entry = F.expr(
        "struct(length(expression), length(host), verdict, expression AS rule, digest)"
    )
    rules_by_prefix = materialize(
        _with_digest(
            rules.withColumn("expression", F.concat("host", "path")), prefix_bytes
        )
        .groupBy("prefix")
        .agg(F.collect_set(entry).alias("entries"))
    )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        # Regroup duplicate rows by source partition so they are not all shuffled to one task.
        F.spark_partition_id().alias("origin"),
    )
    expressions = _build_lookup_expressions(F.col("host"), F.col("path"), rule_lengths)
    exploded = parsed.select(
        "*", F.posexplode_outer(expressions).alias("place", "expression")
    )
    candidates = lookup_join(
        _with_digest(exploded, prefix_bytes),
        rules_by_prefix,
        ["prefix"],
        row_key="origin",
    )
    return (
        candidates.groupBy("page_id", "host", "path", "origin")
        .agg(
            F.expr(
                "max(array_max(filter(entries, entry -> entry.digest = digest))) AS winner"
            ),
            F.expr("count_if(coalesce(place, 0) = 0) AS copies"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select(
            "page_id",
            "host",
            "path",
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )
