"""Parse paginated JSON API responses into records.

A page is valid if its body is one complete JSON object with an array of objects under ``records``.
Malformed pages are rejected entirely, since a partially parsed page would look complete. Fields
are parsed as variants, so the number ``12.0`` stays distinct from the string ``"12.0"`` and a field
with an unexpected type does not invalidate its page.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import (
    CHANGE_TIME_FIELD,
    ENTITIES,
    ID_FIELD,
    REQUIRED_FIELDS,
    Entity,
)
from dealhouse.functions.sql_text import quoted
from dealhouse.functions.text import json_as_text
from dealhouse.operators.increments import is_text_after
from dealhouse.operators.sizes import repartition_if_small
from dealhouse.session import create_small_df, union_all

PAGE_SCHEMA = "page_id bigint, sf_object string, fetched_at timestamp, body string"

# JSON key holding the source's per-record metadata; it is not a data field.
_METADATA_FIELD = "attributes"
_FILE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def write_page_files(pages_df: DataFrame, path: str) -> None:
    """Write pages to a new directory as JSON Lines, partitioned by ``sf_object``."""
    pages_df.write.options(**_FILE_OPTIONS).partitionBy("sf_object").json(path)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read pages written by ``write_page_files``."""
    pages_df = (
        spark.read.schema(PAGE_SCHEMA)
        .options(mode="FAILFAST", **_FILE_OPTIONS)
        .json(path)
    )
    # Spark reads an empty-string partition value back as null.
    return pages_df.fillna({"sf_object": ""})


def _explode_pages(
    pages_df: DataFrame, record_type: str, record_expr: str = "record"
) -> DataFrame:
    # The parser stops after the first JSON value and would ignore trailing text. Wrap the body in
    # an envelope so that truncation or trailing text keeps the "whole" sentinel from being parsed.
    envelope = F.concat(F.lit('{"page":['), "body", F.lit('],"whole":true}'))
    schema = f"page array<struct<records: array<{record_type}>>>, whole boolean, fault string"
    records_array_expr = f"""
        CASE WHEN parsed.whole AND parsed.fault IS NULL AND size(parsed.page) = 1
                  AND forall(get(parsed.page, 0).records, record -> record IS NOT NULL)
        THEN transform(get(parsed.page, 0).records, record -> {record_expr}) END AS records
    """
    page_cols = ["page_id", "sf_object", "fetched_at"]
    # Mark malformed pages with a null record. With a flag computed before the explode, downstream
    # filters would be pushed below the parse and each page would be parsed again to evaluate them.
    return (
        (pages_df if pages_df.isStreaming else repartition_if_small(pages_df))
        .withColumn("parsed", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        .selectExpr(*page_cols, "body", records_array_expr)
        .selectExpr(*page_cols, "if(records IS NULL, body, NULL) AS body", "records")
        .selectExpr(
            *page_cols,
            "body",
            "posexplode(coalesce(records, array(NULL))) AS (place, record)",
        )
        .selectExpr(
            *page_cols,
            "if(record IS NULL, 0, place + 1) AS record_no",
            "record",
            "if(record IS NULL, struct(page_id, fetched_at, body), NULL) AS unreadable_page",
        )
    )


def parse_page_records(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse pages into one row per record.

    Each row has the page metadata, a 1-based ``record_no`` and a ``record`` struct of strings.
    A malformed page produces one row with ``record_no`` 0 and its body in ``unreadable_page``.
    The parser skips JSON keys that are not in ``fields``, such as the record metadata.
    """
    names = [quoted(name) for name in fields]
    fields_ddl = ", ".join(f"{name}: variant" for name in names)
    string_exprs = ", ".join(
        f"{json_as_text(f'record.{name}')} AS {name}" for name in names
    )
    return _explode_pages(pages_df, f"struct<{fields_ddl}>", f"struct({string_exprs})")


def land_pages(pages_df: DataFrame, entity: Entity, fields: Sequence[str]) -> DataFrame:
    """Parse an entity's pages into raw string columns, plus ``fetched_at`` and ``unreadable_page``.

    Curated fields that are not in ``fields`` are null. Also supports streaming DataFrames.
    """
    records_df = parse_page_records(
        pages_df.filter(F.col("sf_object") == entity.source_object), fields
    )
    exprs = {name: f"record.{quoted(name)}" for name in fields}
    return records_df.selectExpr(
        *(
            f"{exprs.get(name, 'string(NULL)')} AS {quoted(name.lower())}"
            for name in entity.fields
        ),
        "fetched_at",
        "unreadable_page",
    )


@dataclass(frozen=True)
class PageSource:
    """A ``Source`` backed by API response pages and object describe metadata."""

    pages: DataFrame
    describes: DataFrame

    def offered_fields(self, entity: Entity) -> set[str]:
        """Return the curated fields listed in the entity's describe metadata."""
        curated_fields = F.split(F.lit(" ".join(entity.fields)), " ")
        describe_df = self.describes.filter(F.col("sf_object") == entity.source_object)
        row = describe_df.select(
            F.array_intersect(curated_fields, "field_list.name")
        ).first()
        return set(row[0] or ()) if row else set()

    def pull(
        self, entity: Entity, fields: Sequence[str], after: datetime | None
    ) -> DataFrame:
        """Extract the entity's changed records, plus one row per malformed page."""
        landed_df = land_pages(self.pages, entity, fields).drop("fetched_at")
        is_changed = is_text_after(CHANGE_TIME_FIELD.lower(), after)
        return landed_df.filter(F.col("unreadable_page").isNotNull() | is_changed)


def build_record_index(pages_df: DataFrame) -> DataFrame:
    """Index records by page and position, with id, name, modification timestamp and deletion flag.

    Malformed pages are handled as in ``parse_page_records``. Pages of non-curated objects are
    parsed using only the fields common to all objects.
    """
    common_fields = {
        "id": ID_FIELD,
        "name": "Name",
        "systemmodstamp": CHANGE_TIME_FIELD,
    }
    curated_objects = [entity.source_object for entity in ENTITIES]
    schemas = [
        (F.col("sf_object") == entity.source_object, entity.fields)
        for entity in ENTITIES
    ]
    schemas.append(
        (
            ~F.col("sf_object").isin(curated_objects),
            (*common_fields.values(), "IsDeleted"),
        )
    )
    return union_all(
        parse_page_records(pages_df.filter(object_filter), fields).selectExpr(
            "page_id",
            "record_no",
            "sf_object",
            "record_no > 0 AS readable",
            *(f"record.{field} AS {name}" for name, field in common_fields.items()),
            "try_cast(record.IsDeleted AS boolean) AS is_deleted",
            "unreadable_page",
        )
        for object_filter, fields in schemas
    )


def explode_record_fields(pages_df: DataFrame) -> DataFrame:
    """Return one row per record field, curated or not, as ``field_name`` and variant ``value``."""
    record_id = json_as_text(f"record['{ID_FIELD}']")
    location_cols = ["page_id", "record_no", "sf_object"]
    return (
        _explode_pages(pages_df, "map<string, variant>")
        .selectExpr(*location_cols, f"{record_id} AS id", "record")
        .selectExpr(*location_cols, "id", "explode(record) AS (field_name, value)")
        .filter(F.col("field_name") != _METADATA_FIELD)
    )


def extract_nested_values(pages_df: DataFrame) -> DataFrame:
    """Extract object and array fields, such as compound addresses, as JSON strings."""
    member_count = """
        coalesce(array_size(map_keys(try_cast(value AS map<string, variant>))),
                 array_size(try_cast(value AS array<variant>)))
    """
    return (
        explode_record_fields(pages_df)
        .selectExpr(
            "page_id",
            "record_no",
            "field_name",
            "sf_object",
            "id",
            f"{member_count} AS member_count",
            "to_json(value) AS json_text",
        )
        .filter("member_count IS NOT NULL")
    )


def build_field_inventory(
    source: PageSource, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """List every curated, described or observed field with its non-null record count.

    ``status`` is ``selected`` if the field is loaded, ``skipped`` if it is curated but missing from
    the describe metadata, and ``extra`` if it is not curated.
    """
    object_filter = F.col("sf_object").isin(
        [entity.source_object for entity in entities]
    )
    curated_df = create_small_df(
        source.pages.sparkSession,
        (
            (entity.source_object, name, position, False, 0)
            for entity in entities
            for position, name in enumerate(entity.fields, start=1)
        ),
        "sf_object string, field_name string, position int, listed boolean, filled bigint",
    )
    describe_df = source.describes.filter(object_filter).selectExpr(
        "sf_object",
        "explode(field_list.name) AS field_name",
        "int(NULL) AS position",
        "true AS listed",
        "0L AS filled",
    )
    observed_df = explode_record_fields(source.pages.filter(object_filter)).selectExpr(
        "sf_object",
        "field_name",
        "int(NULL) AS position",
        "false AS listed",
        "if(value IS NULL OR is_variant_null(value), 0L, 1L) AS filled",
    )
    return (
        union_all(
            [
                curated_df,
                describe_df.filter(F.col("field_name") != _METADATA_FIELD),
                observed_df,
            ]
        )
        .groupBy("sf_object", "field_name")
        .agg(
            F.expr(
                "CASE WHEN max(position) IS NULL THEN 'extra'"
                " WHEN bool_or(listed) THEN 'selected' ELSE 'skipped' END AS status"
            ),
            F.max("position").alias("curated_position"),
            F.col("field_name").isin(*REQUIRED_FIELDS).alias("is_required"),
            F.sum("filled").alias("filled_records"),
        )
    )
