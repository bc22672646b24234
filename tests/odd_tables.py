"""Generators for small test tables in which most rows are edge cases.

All case records and corrupted values are synthetic. IDs, dates and timestamps are sampled from
small pools so that ties, duplicates and conflicting records are common.
"""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from random import Random

from docketry.schemas import (
    CASE_FIELDS,
    CSV_HEADER,
    CURATED,
    DIMENSIONS,
    FACTS,
    MANIFEST,
    MEMBER_KEYS,
    MEMBER_TABLES,
    RAW_CASES,
    SOURCE_LINES,
    Dimension,
)
from tests.rows import (
    HEADER,
    LOAD_TIMESTAMPS,
    curated_case,
    make_file_lines,
    raw_case,
    write_parquet,
)

PLACEHOLDER_ID = "XX-00-000000000"
# The last two IDs sort differently in code point order and UTF-16 order.
_EDGE_CASE_IDS = ["", "\t", "a-1", "A-2\t", "A -3", "O'Hara", "\uff21", "\U0001f600"]
IDS = [f"A-{n}" for n in range(150)] + _EDGE_CASE_IDS
FOLDERS = ["North_Varrow", "Oskerby", "Île d'Ys", "50% a=b+c"]

# Dates on year and week boundaries, and dates exactly 30 days apart.
_VALID_DATES = [
    *("31/12/2022", "01/01/2023", "31/01/2023", "31/12/2023"),
    *("29/02/2024", "01/12/2024", "30/12/2024", "31/12/2024"),
]
_INVALID_DATES = [
    "29/02/2023",
    "1/2/2024",
    "2024-02-01",
    "01/02/2024 ",
    "01/02/24",
    "N/A",
    "  ",
    None,
]
_VALID_TIMESTAMPS = [
    "04/11/2018 00:30",
    "31/12/2024 23:59",
    "31/01/2025 23:58",
    "31/01/2025 23:59",
    "01/02/2025 00:00",
    "01/03/2025 02:00",
    "30/06/2025 12:00",
    "31/12/2025 23:59",
    "01/01/2026 00:00",
]
_INVALID_TIMESTAMPS = [
    "01/02/2025 24:00",
    "01/02/2025 9:05",
    "01/02/2025 09:05:10",
    "01/02/2025",
    "",
    None,
]
_LONG_TEXT = "See the note, " + "it goes on and on " * 20

_RAW_VALUES = {
    "case_id": IDS
    + [PLACEHOLDER_ID, f" {PLACEHOLDER_ID} "] * 40
    + [" A-1 ", "  ", None] * 3,
    "region_name": [
        "north varrow",
        "NORTH_VARROW",
        " Oskerby",
        "île d'ys",
        "\tOskerby",
        " ",
        None,
    ],
    "offence_type": [
        "Theft",
        "Theft ",
        "theft",
        "Thef",
        "Fraud, minor",
        _LONG_TEXT,
        "  ",
        None,
    ],
    "age_group": ["25-34", " 65+", None] * 10 + ["0-17", "18-24"],
    "gender": ["female", "FEMALE ", "self described", None],
    "ethnicity": ["ōvren", "ōvren élan", "Ardenish", "ardenish", " "],
    "charge_date": _VALID_DATES * 3 + _INVALID_DATES,
    "resolution_date": _VALID_DATES * 2
    + _INVALID_DATES
    + ["15/06/2021", "02/03/2025", None, None],
    "outcome": ["Convicted", "convicted", "open", "Acquitted ", " ", None],
    "source_modified_ts": _VALID_TIMESTAMPS * 3 + _INVALID_TIMESTAMPS,
    "source_folder": FOLDERS,
    "load_ts": LOAD_TIMESTAMPS,
}
_STORED_DATES = [datetime.strptime(day, "%d/%m/%Y").date() for day in _VALID_DATES]
_STORED_TIMESTAMPS = [
    datetime.strptime(ts, "%d/%m/%Y %H:%M") for ts in _VALID_TIMESTAMPS
] + [None]
_CURATED_VALUES = {
    "region_name": ["North Varrow", "North_varrow", "Oskerby", "\tOskerby", "", None],
    "offence_type": [
        "Theft",
        "theft",
        "Thef",
        "Fraud, minor",
        "Arson",
        "_",
        _LONG_TEXT,
        "",
        None,
    ],
    "age_group": ["25-34", "\t25-34", "Unknown", ""],
    "gender": ["Female", "Unknown"],
    "ethnicity": ["Ōvren", "Ardenish"],
    "charge_date": [*_STORED_DATES, date(2025, 1, 2), None],
    "resolution_date": [
        *_STORED_DATES,
        date(2021, 6, 15),
        date(2025, 3, 2),
        None,
        None,
    ],
    "outcome": ["Open", "open", "Convicted", "Acquitted", ""],
    "source_modified_ts": _STORED_TIMESTAMPS,
}
_DATE_KEYS = [20240229, 20221231, 20230101, 20241230, 20241231] * 2 + [
    20230229,
    2024011,
    -1,
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write one Parquet file per input table and return the output directory."""
    rng = Random(seed)
    ids = sorted({PLACEHOLDER_ID, *_EDGE_CASE_IDS[:3], *rng.sample(IDS, 110)})
    cases = [
        curated_case(case_id, **_generate_row(rng, _CURATED_VALUES)) for case_id in ids
    ]
    cases[1]["charge_month"], cases[2]["charge_year"] = None, 1999
    raw = [_generate_row(rng, _RAW_VALUES) for _ in range(500)]
    missed_delivery = (FOLDERS[1], LOAD_TIMESTAMPS[1])
    raw = [
        row for row in raw if (row["source_folder"], row["load_ts"]) != missed_delivery
    ]
    # An update moves the only case out of a month partition, leaving it empty.
    raw.append(
        raw_case(
            "Mover", charge_date="15/07/2022", source_modified_ts=_VALID_TIMESTAMPS[0]
        )
    )
    raw.append(
        raw_case("Mover", charge_date=_VALID_DATES[0], load_ts=LOAD_TIMESTAMPS[2])
    )
    tables = {
        MANIFEST: [
            (name,) for name in (*FOLDERS[1:], FOLDERS[1], None, "north_varrow")
        ],
        SOURCE_LINES: _generate_source_lines(rng),
        RAW_CASES: raw + rng.sample(raw, 40),
        CURATED: cases,
        FACTS: [
            _generate_fact(rng, case) for case in (*cases[:90], curated_case("Gone"))
        ],
        **{
            dimension.layout: _generate_members(rng, cases, dimension)
            for dimension in DIMENSIONS
        },
    }
    for spec, rows in tables.items():
        write_parquet(
            output_dir / f"{spec.name}.parquet", spec, rng.sample(rows, len(rows))
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for spec in (MANIFEST, SOURCE_LINES, RAW_CASES, CURATED, FACTS, *MEMBER_TABLES):
        write_parquet(output_dir / f"{spec.name}.parquet", spec, [])
    return str(output_dir)


def _generate_row(rng: Random, values_by_column: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in values_by_column.items()}


def _generate_members(
    rng: Random, cases: list[dict], dimension: Dimension
) -> list[tuple]:
    """Return all but one of the cases' dimension members, with sparse, unordered surrogate keys."""
    labels = {tuple(case[name] for name in dimension.labels) for case in cases}
    members = sorted(member for member in labels if all(member))[1:]
    keys = rng.sample(range(1, len(members) + 3), len(members))
    return [(key, *member) for key, member in zip(keys, members)]


def _generate_fact(rng: Random, case: dict) -> dict:
    return {
        **case,
        **{key: rng.choice([1, 2, 3, 4, 5, 6, None]) for key in MEMBER_KEYS},
        "charge_date_key": rng.choice(_DATE_KEYS),
        "resolution_date_key": rng.choice(_DATE_KEYS),
        "source_modified_ts": rng.choice(
            [case["source_modified_ts"]] * 5 + _STORED_TIMESTAMPS
        ),
    }


def _generate_source_lines(rng: Random) -> list[dict]:
    headers = [
        HEADER,
        "\ufeff" + HEADER.lower(),
        ",".join(f'"{name}"' for name in CSV_HEADER),
        HEADER.replace("Gender,Ethnicity", "Ethnicity,Gender"),
        f"Note,{HEADER}",
        f"{HEADER},Outcome",
        "",
    ]
    lines = make_file_lines(
        FOLDERS[1], "no header.csv", [_generate_csv_line(rng) for _ in range(5)], 2
    )
    lines += make_file_lines(FOLDERS[2], "only_header.csv", [HEADER])
    for index, header in enumerate(headers):
        body = [_generate_csv_line(rng) for _ in range(30)] + [
            "",
            "   ",
            "\t",
            ",,,,,,,,,",
        ]
        texts = [header, header, *rng.sample(body, len(body)), body[0]]
        lines += make_file_lines(
            FOLDERS[index % len(FOLDERS)], f"_cases {index % 5}.csv", texts
        )
    return lines


def _generate_csv_line(rng: Random) -> str:
    row = _generate_row(rng, _RAW_VALUES)
    fields = [*(row[name] or "" for name in CASE_FIELDS), "extra"]
    fields = fields[: rng.choice([3, 11] + [10] * 8)]
    quote_all = rng.random() < 0.2
    return ",".join(
        f'"{field}"' if quote_all or "," in field else field for field in fields
    )
