"""Definitions of the three CRM objects: their source fields, staging column names and types."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from dealhouse.functions.casts import (
    DATE,
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    MONEY,
    PERCENT,
    TEXT,
    CastRule,
)

# Source field names of the record id and change timestamp, which incremental loading requires.
ID_FIELD = "Id"
CHANGE_TIME_FIELD = "SystemModstamp"
REQUIRED_FIELDS = (ID_FIELD, CHANGE_TIME_FIELD)

# The picklist values that reports expect; stages are in the order of the sales process.
ACCOUNT_TYPES = (
    "Customer - Direct",
    "Customer - Channel",
    "Prospect",
    "Partner",
    "Other",
)
CLOSED_WON = "Closed Won"
CLOSED_LOST = "Closed Lost"
STAGES = (
    "Prospecting",
    "Qualification",
    "Needs Analysis",
    "Value Proposition",
    "Id. Decision Makers",
    "Proposal/Price Quote",
    "Negotiation/Review",
    CLOSED_WON,
    CLOSED_LOST,
)


class Attribute(NamedTuple):
    """A staging column, with its raw source column, cast rule and whether it is staging-only."""

    name: str
    raw_column: str
    text_type: CastRule = TEXT
    staging_only: bool = False


@dataclass(frozen=True)
class Entity:
    """A source object whose records have a primary key and change over time.

    ``fields`` are the curated fields as named in the source; the raw table has them in lower
    case. ``attributes`` define the staging model, starting with the primary key.
    """

    source_object: str
    table: str
    fields: tuple[str, ...]
    attributes: tuple[Attribute, ...]

    def __post_init__(self) -> None:
        if missing := [name for name in REQUIRED_FIELDS if name not in self.fields]:
            raise ValueError(f"{self.source_object} must curate {', '.join(missing)}")
        if unknown := {a.raw_column for a in self.attributes}.difference(
            self.raw_columns
        ):
            raise ValueError(
                f"{self.source_object} stages uncurated columns {sorted(unknown)}"
            )

    def narrowed_to(self, *names: str) -> Entity:
        """Return a copy with only these attributes, the key, delete flag and change timestamp."""
        selected_names = {self.key, *names, "is_deleted", "systemmodstamp"}
        attributes = tuple(a for a in self.attributes if a.name in selected_names)
        raw_columns = {a.raw_column for a in attributes}
        fields = tuple(name for name in self.fields if name.lower() in raw_columns)
        return replace(self, fields=fields, attributes=attributes)

    @property
    def key(self) -> str:
        """The name of the primary key column in staging and downstream models."""
        return self.attributes[0].name

    @property
    def raw_columns(self) -> list[str]:
        """The names of the raw table's source columns, which are all strings."""
        return [name.lower() for name in self.fields]

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table: source columns, extraction timestamp and run id."""
        columns_ddl = ", ".join(f"{name} string" for name in self.raw_columns)
        return f"{columns_ddl}, extracted_at timestamp, dag_run_id string"

    @property
    def state_columns(self) -> list[str]:
        """The staging columns that the current-state table keeps."""
        return [a.name for a in self.attributes if not a.staging_only] + [
            "extracted_at"
        ]

    @property
    def staging_model(self) -> str:
        """The name of the staging view."""
        return f"stage_{self.table}"

    @property
    def current_model(self) -> str:
        """The name of the current-state table."""
        return f"current_{self.table}"


# The curated fields of each object, as named in the source, in raw table column order.
_ACCOUNT_FIELDS = """
    Id Name AccountNumber Type Industry AnnualRevenue NumberOfEmployees Website Phone OwnerId
    ParentId BillingStreet BillingCity BillingState BillingPostalCode BillingCountry
    ShippingStreet ShippingCity ShippingState ShippingPostalCode ShippingCountry
    IsDeleted CreatedDate LastModifiedDate SystemModstamp
    CustomerPriority__c SLA__c Active__c NumberofLocations__c UpsellOpportunity__c
    SLASerialNumber__c SLAExpirationDate__c
"""
_CONTACT_FIELDS = """
    Id AccountId FirstName LastName Name Email Phone MobilePhone Title Department LeadSource
    MailingStreet MailingCity MailingState MailingPostalCode MailingCountry OwnerId
    IsDeleted CreatedDate LastModifiedDate SystemModstamp
    Level__c Languages__c
"""
_OPPORTUNITY_FIELDS = """
    Id AccountId Name StageName Amount Probability CloseDate Type ForecastCategoryName
    IsClosed IsWon LeadSource NextStep CampaignId OwnerId CurrencyIsoCode
    IsDeleted CreatedDate LastModifiedDate SystemModstamp
    DeliveryInstallationStatus__c TrackingNumber__c OrderNumber__c CurrentGenerators__c
    MainCompetitors__c
"""

ACCOUNT = Entity(
    source_object="Account",
    table="accounts",
    fields=tuple(_ACCOUNT_FIELDS.split()),
    attributes=(
        Attribute("account_id", "id"),
        Attribute("account_name", "name"),
        Attribute("account_number", "accountnumber"),
        Attribute("account_type", "type"),
        Attribute("industry", "industry"),
        Attribute("annual_revenue", "annualrevenue", MONEY),
        Attribute("number_of_employees", "numberofemployees", INTEGER),
        Attribute("website", "website"),
        Attribute("phone", "phone"),
        Attribute("owner_id", "ownerid"),
        Attribute("parent_account_id", "parentid"),
        Attribute("billing_city", "billingcity"),
        Attribute("billing_state", "billingstate"),
        Attribute("billing_country", "billingcountry"),
        Attribute("shipping_city", "shippingcity"),
        Attribute("shipping_state", "shippingstate"),
        Attribute("shipping_country", "shippingcountry"),
        Attribute("is_deleted", "isdeleted", BOOLEAN, staging_only=True),
        Attribute("is_active", "active__c", BOOLEAN),
        Attribute(
            "number_of_locations", "numberoflocations__c", INTEGER, staging_only=True
        ),
        Attribute(
            "sla_expiration_date", "slaexpirationdate__c", DATE, staging_only=True
        ),
        Attribute("systemmodstamp", "systemmodstamp", TIMESTAMP),
    ),
)

CONTACT = Entity(
    source_object="Contact",
    table="contacts",
    fields=tuple(_CONTACT_FIELDS.split()),
    attributes=(
        Attribute("contact_id", "id"),
        Attribute("account_id", "accountid"),
        Attribute("first_name", "firstname"),
        Attribute("last_name", "lastname"),
        Attribute("full_name", "name"),
        Attribute("email", "email"),
        Attribute("phone", "phone"),
        Attribute("mobile_phone", "mobilephone"),
        Attribute("title", "title"),
        Attribute("department", "department"),
        Attribute("lead_source", "leadsource"),
        Attribute("owner_id", "ownerid"),
        Attribute("is_deleted", "isdeleted", BOOLEAN, staging_only=True),
        Attribute("created_at", "createddate", TIMESTAMP, staging_only=True),
        Attribute("last_modified_at", "lastmodifieddate", TIMESTAMP, staging_only=True),
        Attribute("systemmodstamp", "systemmodstamp", TIMESTAMP),
    ),
)

OPPORTUNITY = Entity(
    source_object="Opportunity",
    table="opportunities",
    fields=tuple(_OPPORTUNITY_FIELDS.split()),
    attributes=(
        Attribute("opportunity_id", "id"),
        Attribute("account_id", "accountid"),
        Attribute("opportunity_name", "name"),
        Attribute("stage_name", "stagename"),
        Attribute("amount", "amount", MONEY),
        Attribute("probability", "probability", PERCENT),
        Attribute("close_date", "closedate", DATE),
        Attribute("opportunity_type", "type"),
        Attribute("forecast_category_name", "forecastcategoryname"),
        Attribute("is_closed", "isclosed", BOOLEAN),
        Attribute("is_won", "iswon", BOOLEAN),
        Attribute("lead_source", "leadsource"),
        Attribute("next_step", "nextstep"),
        Attribute("owner_id", "ownerid"),
        Attribute("currency_iso_code", "currencyisocode"),
        Attribute("is_deleted", "isdeleted", BOOLEAN, staging_only=True),
        Attribute("created_at", "createddate", TIMESTAMP, staging_only=True),
        Attribute("last_modified_at", "lastmodifieddate", TIMESTAMP, staging_only=True),
        Attribute("systemmodstamp", "systemmodstamp", TIMESTAMP),
    ),
)

ENTITIES = (ACCOUNT, CONTACT, OPPORTUNITY)
