"""Duplicate contact detection."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.graphs import connected_components
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import materialize

# Dummy emails entered to satisfy a required field. They do not identify a contact.
PLACEHOLDER_EMAILS = ("none@placeholder.example",)
MIN_PHONE_DIGITS = 7


def normalize_contact_identifiers(
    contacts: DataFrame, ignored_emails: Collection[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Return each contact's normalized email ``address`` and mobile ``number``; null if invalid."""
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    phone_digits = F.regexp_replace("mobile_phone", "[^0-9]+", "")
    normalized = contacts.filter("contact_id IS NOT NULL").select(
        "contact_id", email.alias("address"), phone_digits.alias("number")
    )
    is_valid_email = F.col("address").contains("@") & ~F.col("address").isin(
        list(ignored_emails)
    )
    return normalized.withColumns(
        {
            "address": F.when(is_valid_email, F.col("address")),
            "number": F.when(F.length("number") >= MIN_PHONE_DIGITS, F.col("number")),
        }
    )


def find_duplicate_contact_groups(
    contacts: DataFrame, ignored_emails: Collection[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Group contacts that share an email or a phone number, directly or transitively.

    Returns each ``contact_id`` with its group's minimum id and size. To avoid pairwise comparison,
    the graph uses emails as nodes: each contact adds an edge from its email to the minimum email
    seen with its phone number. A shared email therefore needs no edges, and the many contacts
    without a duplicate are excluded from the graph.
    """
    identifiers = materialize(normalize_contact_identifiers(contacts, ignored_emails))
    min_email_by_phone = identifiers.groupBy("number").agg(
        F.expr("min(address) AS anchor")
    )
    # A phone number with no email is its own node. It has no "@", so cannot collide with an email.
    contact_nodes = materialize(
        lookup_join(
            identifiers, min_email_by_phone, ["number"], row_key="contact_id"
        ).selectExpr(
            "contact_id", "coalesce(address, anchor, number) AS node", "anchor"
        )
    )
    components = connected_components(
        contact_nodes.selectExpr("node AS a", "anchor AS b")
    )
    contact_components = lookup_join(
        contact_nodes, components, ["node"], row_key="contact_id"
    ).selectExpr("contact_id", "coalesce(component, node) AS component")
    groups = contact_components.groupBy("component").agg(
        F.expr("min(contact_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return lookup_join(
        contact_components, groups, ["component"], row_key="contact_id"
    ).selectExpr(
        "contact_id",
        "coalesce(group_id, contact_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
