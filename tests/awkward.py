"""Generate a small archive with as many edge cases as its data contract allows.

All names, addresses, numbers and malformed text here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dealhouse.entities import (
    ACCOUNT,
    ACCOUNT_TYPES,
    CONTACT,
    ENTITIES,
    OPPORTUNITY,
    STAGES,
    Entity,
)

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
SCHEMAS = {
    **{
        f"landed_{entity.table}": dict.fromkeys(entity.raw_columns, TEXT)
        | {"extracted_at": TIMESTAMP, "dag_run_id": TEXT}
        for entity in ENTITIES
    },
    "opportunity_snapshots": {
        "opportunity_id": TEXT,
        "snapshot_date": pa.date32(),
        "stage_name": TEXT,
        "amount": pa.decimal128(18, 2),
        "probability": pa.decimal128(5, 2),
        "close_date": pa.date32(),
        "source_last_modified_at": TIMESTAMP,
    },
    "api_pages": {
        "page_id": pa.int64(),
        "sf_object": TEXT,
        "fetched_at": TIMESTAMP,
        "body": TEXT,
    },
    "object_describes": {
        "sf_object": TEXT,
        "field_list": pa.list_(pa.struct({"name": TEXT, "type": TEXT})),
    },
    "extract_watermarks": {
        "sf_object": TEXT,
        "last_systemmodstamp": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    "transform_markers": {
        "job_name": TEXT,
        "last_raw_marker": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
}

START = datetime(2024, 1, 1, tzinfo=UTC)
WATERMARK = datetime(2024, 1, 29, 12, 0, 0, 900_000, tzinfo=UTC)
# Some extracts fall on the same day, and some exactly at midnight, when jobs run.
EXTRACT_HOURS = (0, 30, 47.99, 200, 290, 360, 361, 500, 576, 600, 696, 719)
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_IDS = ["", " ", "x", "X", "it's", "￮", "\U0001f600"]
IDS = {
    ACCOUNT: [f"A{n}" for n in range(70)] + EDGE_CASE_IDS,
    CONTACT: [f"C{n}" for n in range(120)] + EDGE_CASE_IDS,
    OPPORTUNITY: [f"O{n}" for n in range(150)] + EDGE_CASE_IDS,
}
NON_TRUE_VALUES = ["false", "false", "false", "F", "0", "No", None, "", "off", " true"]
YES = ["true", "T", "1", "YES", "y"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "1e3",
    "+5",
    ".5",
    "5.",
    "7\n",
    "１２",
    "007",
    "12.0",
    "-3",
]
EDGE_CASE_NUMBERS += [
    "-0.004",
    "-0.005",
    "2147483648",
    "9999999999999999.99",
    "9999999999999999.995",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-2-3",
    "2024-01-31 ",
    "2019-12-31",
    "0000-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-01-05",
    "2024-01-05T24:00:00Z",
    "2024-01-05T10:00:00Z\n",
]
STAGE_NAMES = [*STAGES, None, "", "closed won", "Prospecting ", "Négociation"]
INDUSTRIES = ["Technology", "Technology", "Retail", "Banking", "Retail ", "", None]
TEXT_VALUES = [None, "", " ", "a", "b", 'say "hi"\\\n', "é\U0001f600", "long " * 300]


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive. Omitted tables are empty, and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, to pass to ``write_archive``."""
    rng = random.Random(seed)
    return {
        **{
            f"landed_{entity.table}": _generate_landed_rows(rng, entity)
            for entity in ENTITIES
        },
        "opportunity_snapshots": _generate_history(rng),
        "api_pages": _generate_pages(rng),
        "object_describes": [_make_describe(entity) for entity in ENTITIES],
        "extract_watermarks": [
            {
                "sf_object": name,
                "last_systemmodstamp": WATERMARK,
                "updated_at": WATERMARK,
            }
            for name in ("Contact", "Opportunity", "Lead")
        ],
        "transform_markers": [
            {"job_name": job, "last_raw_marker": marker, "updated_at": START}
            for job, marker in [
                ("crm_models", START),
                ("new", None),
                ("ahead", WATERMARK),
            ]
        ],
    }


def _random_id(rng: random.Random, entity: Entity, hot: float = 0.3) -> str | None:
    if rng.random() < hot:
        return IDS[entity][0]
    return rng.choice([*IDS[entity], None, None, None])


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str:
    return rng.choice(
        [
            timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f+0000"),
            timestamp.strftime("%Y-%m-%d %H:%M:%S.%f"),
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.astimezone(
                timezone(timedelta(hours=-5, minutes=-30))
            ).isoformat(),
        ]
    )


def _value_or_edge_case(
    rng: random.Random, value: object, edge_cases: list
) -> str | None:
    return str(value) if rng.random() < 0.75 else rng.choice(edge_cases)


def _generate_values(rng: random.Random, entity: Entity) -> dict[str, str | None]:
    day = date(2024, 1, 31) + timedelta(
        rng.choice([-1, 0, 30, 31, 90, 91, rng.randint(-90, 90)])
    )
    created_at = _format_timestamp_randomly(
        rng, START - timedelta(hours=rng.randrange(4_000))
    )
    column_values = {
        "accountid": _value_or_edge_case(
            rng, _random_id(rng, ACCOUNT) or "gone", [None, "A1", "A2"]
        ),
        "parentid": _value_or_edge_case(
            rng, _random_id(rng, ACCOUNT, hot=0.1) or "gone", [None]
        ),
        "type": rng.choice([*ACCOUNT_TYPES, *ACCOUNT_TYPES[:3], None, "", "partner"]),
        "industry": rng.choice(INDUSTRIES),
        "stagename": rng.choice(STAGE_NAMES),
        "isdeleted": rng.choice(NON_TRUE_VALUES * 3 + YES),
        "isclosed": rng.choice(NON_TRUE_VALUES + YES),
        "iswon": rng.choice(NON_TRUE_VALUES + YES * 2),
        "active__c": rng.choice(NON_TRUE_VALUES + YES * 6),
        "amount": _value_or_edge_case(
            rng,
            rng.choice([100, "100.00", rng.randrange(10**6) / 8]),
            EDGE_CASE_NUMBERS,
        ),
        "annualrevenue": _value_or_edge_case(
            rng, rng.randrange(10**9), EDGE_CASE_NUMBERS
        ),
        "numberofemployees": _value_or_edge_case(
            rng, rng.randrange(5_000), EDGE_CASE_NUMBERS
        ),
        "numberoflocations__c": _value_or_edge_case(
            rng, rng.randrange(9), EDGE_CASE_NUMBERS
        ),
        "probability": _value_or_edge_case(
            rng, rng.choice([0, 33.335, 69.99, 70, 100, 250]), EDGE_CASE_NUMBERS
        ),
        "closedate": _value_or_edge_case(rng, day, EDGE_CASE_DATES),
        "slaexpirationdate__c": _value_or_edge_case(
            rng, day, [*EDGE_CASE_DATES, "0001-01-01", "9999-12-31"]
        ),
        "createddate": _value_or_edge_case(rng, created_at, EDGE_CASE_TIMESTAMPS),
        "lastmodifieddate": _value_or_edge_case(
            rng, created_at, [*EDGE_CASE_TIMESTAMPS, "1500-03-01T00:00:00Z"]
        ),
        "email": _value_or_edge_case(
            rng,
            rng.choice(["p{}@a.example", " P{}@A.example "]).format(rng.randrange(110)),
            [
                None,
                "",
                "nobody",
                "None@placeholder.example",
                "É@a.example",
                "é@a.example",
            ],
        ),
        "mobilephone": _value_or_edge_case(
            rng, f"(555) 01-{rng.randrange(110):03d}", [None, "555-010"]
        ),
    }
    return {
        name: column_values.get(name, rng.choice(TEXT_VALUES))
        for name in entity.raw_columns
    }


def _generate_landed_rows(rng: random.Random, entity: Entity) -> list[dict]:
    rows = []
    for run_number, hours in enumerate(EXTRACT_HOURS):
        if entity is ACCOUNT and run_number == 3:
            continue
        extracted_at = START + timedelta(hours=hours)
        omit_modstamp = entity is CONTACT and run_number in (0, 4)
        # Keep one version per id and timestamp so that no result depends on how exact ties break.
        extract = {}
        for _ in range(len(IDS[entity]) // 2):
            record_id = _random_id(rng, entity)
            age = rng.choice([0, 600, 601, rng.randrange(200), rng.randrange(10**6)])
            modified_at = rng.choice(
                [START, *[extracted_at - timedelta(seconds=age)] * 8, None]
            )
            modified_at = None if omit_modstamp else modified_at
            modstamp = (
                _format_timestamp_randomly(rng, modified_at)
                if modified_at
                else rng.choice(EDGE_CASE_TIMESTAMPS)
            )
            extract[record_id, modified_at] = _generate_values(rng, entity) | {
                "id": record_id,
                "systemmodstamp": modstamp,
            }
        for row in extract.values():
            landed_row = row | {
                "extracted_at": extracted_at,
                "dag_run_id": f"run {run_number}",
            }
            rows += [landed_row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _generate_history(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        0,
        100,
        100,
        -100,
        200,
        Decimal("9999999999999999.99"),
        Decimal("0.01"),
    ]
    days = [
        date(2023, 12, 25) + timedelta(n) for n in (0, 1, 6, 7, 9, 28, 29, 30, 31, 36)
    ]
    rows = []
    for opportunity_id in [*IDS[OPPORTUNITY], "purged"]:
        for day in rng.sample(days, rng.randrange(len(days))):
            row = {
                "opportunity_id": opportunity_id,
                "snapshot_date": day,
                "stage_name": rng.choice(STAGE_NAMES),
                "amount": rng.choice(amounts),
                "probability": rng.choice(
                    [None, -1, 0, Decimal("9.99"), 10, 55, 100, 101]
                ),
                "close_date": rng.choice(
                    [None, day + timedelta(rng.randint(-20, 120))]
                ),
                "source_last_modified_at": rng.choice([None, START]),
            }
            rows += [row] * rng.choice([1] * 9 + [4])
    return rows + [rows[0]] * (len(rows) // 2)


def _make_describe(entity: Entity) -> dict:
    names = [name.lower() if name == "OwnerId" else name for name in entity.fields[:-1]]
    fields = [
        {"name": name, "type": "string"} for name in [*names, "Extra__c", "Id", None]
    ]
    return {"sf_object": entity.source_object, "field_list": [*fields, None]}


def _record(
    rng: random.Random, entity: Entity, record_id: str | None, modstamp: str | None
) -> str:
    values = _generate_values(rng, entity) | {
        "id": record_id,
        "systemmodstamp": modstamp,
    }
    fields = {name: json.dumps(values[name.lower()]) for name in entity.fields}
    for name in fields.keys() & {
        "Amount",
        "AnnualRevenue",
        "NumberOfEmployees",
        "Phone",
    }:
        fields[name] = "number"
    numbers = [
        "12.0",
        "3.5E8",
        "1e-7",
        "-0.50",
        "1200",
        "0.0",
        '"12.0"',
        "null",
        "123456789012.25",
    ]
    fields = {
        name: rng.choice(numbers) if v == "number" else v for name, v in fields.items()
    }
    fields["IsDeleted"] = rng.choice(["false", "false", "false", "true", "null"])
    fields[entity.fields[-2]] = rng.choice(
        ['{"a":null,"b":[1,"é"]}', "[]", "{}", '"[1]"', "null"]
    )
    fields["Address"] = rng.choice(
        ['{"street": "1 Made Up Way", "city": null}', "[null, 2]"]
    )
    fields["attributes"] = json.dumps({"type": entity.source_object})
    optional_fields = sorted(fields.keys() - {"Id", "SystemModstamp"})
    for name in rng.sample(optional_fields, 2):
        del fields[name]
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


def _generate_pages(rng: random.Random) -> list[dict]:
    bodies = [("Lead", '{"records":[{"Id":"L1","Tags":["a"]}]}'), ("", "oops")]
    for entity in ENTITIES:
        lower_bound = WATERMARK.replace(microsecond=0) - timedelta(minutes=10)
        records = {}
        for _ in range(80):
            record_id = _random_id(rng, entity)
            seconds = rng.choice(
                [0, 0.5, -1, 7_200, 6_600, rng.randrange(-9_000, 7_200)]
            )
            modified_at = rng.choice(
                [*[lower_bound + timedelta(seconds=seconds)] * 9, None]
            )
            modstamp = (
                _format_timestamp_randomly(rng, modified_at)
                if modified_at
                else rng.choice(EDGE_CASE_TIMESTAMPS)
            )
            records[record_id, modified_at] = _record(rng, entity, record_id, modstamp)
        json_records = list(records.values())
        valid = [
            f'{{"done":true,"records":[{",".join(json_records[n::6])}]}}'
            for n in range(6)
        ]
        malformed = [
            None,
            "",
            "null",
            "{}",
            "[]",
            '{"records":null}',
            '{"records":{}}',
            "Busy",
        ]
        malformed += [
            valid[0][:-1],
            valid[0][:-40],
            valid[0] + "}",
            valid[0] + " x",
            f"[{valid[0]}]",
        ]
        malformed += [
            f'{{"records":[{json_records[0]},{extra}]}}'
            for extra in ("null", "1", '""', "[]")
        ]
        malformed += [
            valid[0] + valid[1],
            f"{valid[0]},{valid[1]}",
            "{'records':[]}",
            '{"Records":[{}]}',
        ]
        edge_cases = [
            '{"records":[]}',
            '{"records":[{}]}' * (entity is CONTACT),
            f" \n{valid[1]}\n",
        ]
        bodies += [
            (entity.source_object, body) for body in valid + edge_cases + malformed
        ]
    rng.shuffle(bodies)
    return [
        {
            "page_id": n,
            "sf_object": name,
            "fetched_at": WATERMARK + timedelta(0, n),
            "body": body,
        }
        for n, (name, body) in enumerate(bodies)
    ]
