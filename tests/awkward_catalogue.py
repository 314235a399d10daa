"""A small synthetic film catalogue with many ties, missing values, duplicates and malformed strings."""

import json
import math
import random

from filmstrata.schemas import FILM_FIELDS
from tests.support import (
    at,
    make_detail_row,
    film,
    make_listing_row,
    make_year_file_row,
)

HOT_ID = 7
IDS = [None, -5, 0, 2**40, *range(1, 150)]
LOAD_DATES = ["2025-01-06", "2025-01-13", "2025-01-20", "2025-01-27"]
OVERVIEWS = [
    f"Plot number {n}, which is long enough to link two films." for n in range(12)
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "nan",
    "None",
    'say "hi",\nthen\r\nleave\r',
    "back\\slash\\",
    '"',
    "\ttab ",
    "#1",
    "😀 é",
    "x" * 39,
]
EDGE_CASE_LISTS = [
    None,
    "[]",
    "nan",
    "",
    "['']",
    "['A', '', 'A']",
    "['B','A']",
    "['A', 'B'] ",
    "['Other', 'A']",
    "['a\\', 'B']",
]

VALUES_BY_COLUMN = {
    "adult": [
        "True",
        "False",
        " true\t",
        "NO",
        "y",
        "0",
        "2",
        "nan",
        " NaN ",
        "",
        None,
    ],
    "budget": [None, 0, -5, 1, 8, 20_000, 20_000, 100_000, 400_000, 5_000_000_000],
    "genres": [
        *EDGE_CASE_LISTS,
        "['Drama']",
        "['Drama', 'Drama']",
        "['drama', 'Action']",
        "['', 'Drama', 'Comedy']",
    ],
    "overview": [None, *EDGE_CASE_TEXTS, *OVERVIEWS],
    "popularity": [None, math.nan, -1.5, 0.0, 0.1, 2.25, 1e-5, 893.497],
    "production_countries": [
        *EDGE_CASE_LISTS,
        "[\"Côte d'Or\", 'A']",
        "['C, Union of', 'B']",
        "['ｚ', '😀', 'A']",
        "['Lone']",
    ],
    "release_date": [
        *[
            "2020-01-01",
            "2020-01-01",
            "2020-02-29",
            "2017-12-31",
            "1969-07-20",
            "2025-03-01",
            "1999-08-08",
        ]
        * 4,
        *[
            "2021-02-30",
            "2019-1-5",
            " 2020-01-01",
            "2020-01-01\n",
            "0000-01-01",
            "2020",
            "nan",
            "",
            None,
        ],
    ],
    "revenue": [
        None,
        0,
        -2,
        1,
        19_999,
        20_001,
        112_345,
        261_283,
        100_005,
        9_000_000_000,
    ],
    "runtime": [None, 0, -90, 30, 90, 91, 120, 2**31 - 1, 2**31],
    "spoken_languages": [*EDGE_CASE_LISTS, "['日本語']", "['é', 'é']"],
    "status": [None, "Released", " RELEASED ", "Planned", ""],
    "title": [
        None,
        "",
        "   ",
        "NaN",
        "None",
        "ab",
        " AB ",
        "abc",
        "abd",
        "ba",
        "a",
        "b",
        "a😀c",
        "ÄB",
        "ab\t",
        "a b",
    ],
    "video": ["True", "False", "f", "unknown", None],
    "vote_average": [None, math.nan, -1.0, 0.0, 6.5, 10.0, 11.0],
    "vote_count": [None, 0, -1, 3, 250, -(2**31), 3_000_000_000],
}

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    "{'id': 1}",
    "{}{}",
]


def _random_film_id(rng: random.Random) -> int | None:
    return HOT_ID if rng.random() < 0.33 else rng.choice(IDS)


def _generate_bronze_rows(
    rng: random.Random, count: int, load_dates: list[str], existing_rows: list[dict]
) -> list[dict]:
    """Generate a mix of new rows and exact or near duplicates of earlier rows."""
    rows = []
    for _ in range(count):
        if (existing_rows or rows) and rng.random() < 0.5:
            overrides = {
                name: rng.choice(VALUES_BY_COLUMN[name])
                for name in rng.sample(sorted(VALUES_BY_COLUMN), rng.randrange(3))
            }
            row = (
                rng.choice(existing_rows + rows)
                | overrides
                | rng.choice([{}, {"sample_date": rng.choice(load_dates)}])
            )
        else:
            values = {
                name: rng.choice(choices) for name, choices in VALUES_BY_COLUMN.items()
            }
            row = film(
                _random_film_id(rng), sample_date=rng.choice(load_dates), **values
            )
        rows.append(row)
    return rows


def _generate_response(rng: random.Random, body: dict, failure_rate: float) -> dict:
    """Generate a response status, body and timing.

    Timestamps use five-minute steps, so gaps of exactly five or sixty minutes are common.
    """
    minute = (
        rng.choice([0, 1, 2, 4]) * 7 * 24 * 60
        + 5 * rng.randrange(-15, 15)
        + rng.choice([0, 0, 0, 1 / 60e6])
    )
    timing = {
        "minute": minute,
        "landed": minute + rng.choice([0, 1, 60, 61, 30 * 24 * 60]),
    }
    if rng.random() > failure_rate:
        return timing | {
            "body": json.dumps(
                body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
            )
        }
    status = rng.choice([200, 404, 429, 500, None])
    return timing | {
        "status": status,
        "body": rng.choice(MALFORMED_BODIES) if status == 200 else body,
    }


def _with_missing_fields(rng: random.Random, body: dict) -> dict:
    return {
        key: None if rng.random() < 0.05 else value
        for key, value in body.items()
        if rng.random() > 0.05
    }


def _generate_listing_pages(rng: random.Random) -> list[dict]:
    rows = []
    for crawl_id in range(40):
        year = rng.choice([1969, 1970, 2000, 2024, 2024, 2025])
        total_pages = rng.randrange(1, 8)
        for page in range(rng.choice([0, 1, 1, 1]), total_pages + 2):
            for _ in range(rng.choice([0, *[1] * 8, 2, 2, 3])):
                entries = (
                    {"id": _random_film_id(rng), "popularity": rng.randrange(40) / 8}
                    for _ in range(rng.randrange(6))
                )
                results = [_with_missing_fields(rng, entry) for entry in entries]
                body = _with_missing_fields(
                    rng, {"page": page, "total_pages": total_pages, "results": results}
                )
                rows.append(
                    make_listing_row(
                        len(rows),
                        crawl_id,
                        page,
                        year=year,
                        **_generate_response(rng, body, 0.12),
                    )
                )
    return rows + rng.sample(rows, 30)


def _generate_detail_responses(
    rng: random.Random, bronze_rows: list[dict]
) -> list[dict]:
    rows = []
    for request_id in range(450):
        row = rng.choice([row for row in bronze_rows if row["id"] is not None])
        names = ["Drama", "Drama", "Côte d'Or", "C, Union of", "", None, "日本語"]
        body = {name: row[name] for name in FILM_FIELDS} | {
            "adult": rng.random() < 0.5,
            "video": False,
            "id": rng.choice([row["id"]] * 9 + [3]),
            "popularity": rng.choice([1e-5, 2, 893.497]),
            "vote_average": 7.312,
            "genres": [
                {"id": 1, "name": name} for name in rng.sample(names, rng.randrange(4))
            ],
            "production_countries": [
                {"name": name} for name in rng.sample(names, rng.randrange(3))
            ],
            "spoken_languages": [{"code": "x"}, {"name": "é"}],
            rng.choice(["series", "Title", "a.b"]): rng.choice(
                [None, "null", {"id": 1, "title": "nested"}]
            ),
        }
        body = {} if rng.random() < 0.03 else _with_missing_fields(rng, body)
        rows.append(
            make_detail_row(
                request_id, row["id"], **_generate_response(rng, body, 0.45)
            )
        )
    return rows + rng.sample(rows, 60)


def _format_csv_cell(rng: random.Random, value) -> str:
    if isinstance(value, (int, float)) and rng.random() < 0.1:
        value = rng.choice(
            ["97.0", "-3.0", "97.5", "1,000", "high", "1e3", "1.5f", "9" * 20]
        )
    text = "" if value is None else str(value)
    needs_quotes = (
        any(character in text for character in ',"\r\n') or rng.random() < 0.05
    )
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_year_files(rng: random.Random, bronze_rows: list[dict]) -> list[dict]:
    file_names = ["movies_data_2020.csv"] * 12 + [
        "movies_data_.csv",
        "Movies_Data_2020.CSV",
        "movies_data_2020.csv.tmp",
    ]
    file_contents = [
        "",
        "\n \n",
        "adult",
        'adult,"bud',
        'id,title\n1,"cut',
        'adult\n\n\nTrue\n""\n',
    ]
    for _ in range(40):
        header = rng.sample([*FILM_FIELDS, "extra"], rng.choice([17, 16, 15, 3]))
        lines = [",".join(header)]
        for row in rng.sample(bronze_rows, rng.randrange(12)):
            cells = [_format_csv_cell(rng, row.get(name)) for name in header]
            lines.append(
                ",".join(
                    rng.choice(
                        [cells] * 8
                        + [cells[:-2], [*cells, "surplus"], [*cells, ""], []]
                    )
                )
            )
        file_contents.append(
            "\n".join(lines) + rng.choice(["\n"] * 6 + ["", '\nFalse,"cut off\n'])
        )
    return [
        make_year_file_row(
            text, f"landing/{i}/{rng.choice(file_names)}", minute=719 * i
        )
        for i, text in enumerate(file_contents)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, skewed so that about a third share one film ID."""
    rng = random.Random(seed)
    bronze_rows = _generate_bronze_rows(rng, 900, LOAD_DATES, []) + [
        film(None, sample_date="2025-01-15")
    ]
    arrival_rows = _generate_bronze_rows(
        rng, 300, [*LOAD_DATES, "2025-02-03"], bronze_rows
    )
    return {
        "movies_bronze": bronze_rows,
        "bronze_arrivals": [
            row | {"arrived_at": at(rng.randrange(50))} for row in arrival_rows
        ],
        "listing_pages": _generate_listing_pages(rng),
        "detail_responses": _generate_detail_responses(rng, bronze_rows),
        "year_files": _generate_year_files(rng, bronze_rows),
    }
