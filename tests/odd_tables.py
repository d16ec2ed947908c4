"""Generators for small tables of randomly combined edge-case values. All data is synthetic."""

import json
import math
import random
from datetime import timedelta

from skilltide.functions.roles import DEFAULT_RULES
from skilltide.sources import schemas
from tests.support import api_key, at, iso_date, request

INT_MAX = 2**31 - 1
TERMS = [
    "go",
    "rust",
    "python",
    "power",
    "power bi",
    "bi",
    "c",
    "c++",
    ".net",
    "a_b",
    "größe",
]
WORDS = [
    *TERMS,
    "GO",
    "Rust,",
    "égo",
    "go_",
    "𝐀go",
    "🚀",
    "100",
    "\n",
    "asp.net",
    "c++17",
    "%",
]
TITLES = [
    "",
    "SWE",
    "Backend Dev",
    "back\rend",
    "back\nend",
    "Data Engineer / SRE",
    "Chef 🚀",
    "ﬁ",
]
NAMES = [None, "", " ", "Acme", " acme ", "acme\t", "ÖL", "öl", "🚀", "￥"]
ROLES = ["devops", "DevOps", "other", "data engineer", "", "a%b", "a\\b", "line\nbreak"]
AMOUNTS = [None, -5, 0, 1, 50_000, 50_001, 90_000, INT_MAX]
EXTREME_DAYS = [iso_date("1500-02-28"), iso_date("1969-12-31"), iso_date("9000-01-01")]


def make_edge_case_tables(seed: int) -> dict[schemas.Table, list]:
    """Generate rows for every table, enforcing only the constraints that the jobs rely on."""
    rng = random.Random(seed)
    # Simulate a burst of brute-force attempts with synthetic API keys.
    brute_force_requests = [
        request(-n, f"guess-{n}", "1969-12-31T23:59:59") for n in range(1, 40)
    ]
    return {
        schemas.FEED_PAGES: _with_duplicates(
            rng, [_random_page(rng, n) for n in range(-3, 60)]
        ),
        schemas.JOBS: [_random_job(rng, n) for n in range(0, 400, 2)],
        schemas.SKILLS: _random_skill_counts(rng),
        schemas.API_KEYS: [_key(rng, n) for n in range(-1, 12)],
        schemas.USAGE_LOGS: _with_duplicates(
            rng, [_random_log_row(rng) for _ in range(400)]
        ),
        schemas.REGISTRATIONS: _with_duplicates(
            rng, [_random_registration(rng, n) for n in range(8, 60)]
        ),
        schemas.REQUESTS: _with_duplicates(
            rng, [*(_random_request(rng, n) for n in range(600)), *brute_force_requests]
        ),
        schemas.PENDING_INSERTS: [
            _random_insert(rng, n) for n in rng.sample(range(-9, 500), 400)
        ],
        schemas.SKILL_TERMS: list(zip(TERMS, rng.sample(range(-5, 50), len(TERMS)))),
        schemas.ROLE_RULES: [*map(tuple, DEFAULT_RULES[::-1]), (0, "devops", "ch.f .")],
        schemas.CUSTOM_TERMS: [
            (term, rng.choice(NAMES)) for term in [None, "", *WORDS] * 2
        ],
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    duplicated_rows = rows + rows[::5] + rows[:1] * 9
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _random_date(rng: random.Random):
    typical_date = iso_date("2024-02-01") - timedelta(
        days=rng.randrange(rng.choice([8, 100]))
    )
    return rng.choice(EXTREME_DAYS) if rng.random() < 0.05 else typical_date


def _random_timestamp(rng: random.Random, *start_times: str):
    step = rng.choice([timedelta(seconds=30), timedelta(minutes=30), timedelta(days=1)])
    boundary_offset = timedelta(microseconds=rng.randrange(2))
    return at(rng.choice(start_times)) + step * rng.randrange(3) - boundary_offset


def _random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 4, 12])))


def _random_page(rng: random.Random, page_id: int) -> tuple:
    salaries = [*AMOUNTS, "", "0", "-7", 2.5, False, [], {}, True, "x", INT_MAX + 1]
    elements = []
    for _ in range(rng.randrange(14)):
        fields = {
            "id": rng.choice(
                [None, True, 1.5, "", rng.randrange(20), str(rng.randrange(20))]
            ),
            "position": rng.choice([*TITLES, None]),
            "company": rng.choice([*NAMES, 7]),
            "location": rng.choice([None, "", "Remote"]),
            "salary_min": rng.choice(salaries),
            "description": _random_text(rng),
            "tags": rng.choice(
                [[], [], [""], ["power", "bi"], ["go"], ["", "c++"], [None]]
            ),
        }
        element = {key: value for key, value in fields.items() if rng.random() < 0.85}
        elements.append(
            rng.choice([element] * 8 + [json.dumps(element), [element], None])
        )
    body = json.dumps(
        elements, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    fetched_at = _random_timestamp(
        rng, "2024-01-31", "2024-02-15", "2024-05-16", "2024-08-15"
    )
    return page_id, fetched_at, rng.choice([body] * 8 + [None, body[:-1], body + "]"])


def _random_job(rng: random.Random, job_id: int) -> dict:
    scraped_date = _random_date(rng)
    text = _random_text(rng) + (" Neu_1 2024" if scraped_date.year == 2024 else "")
    return {
        "external_id": f"board-{job_id}",
        "title": rng.choice(TITLES),
        "company": rng.choice(NAMES),
        "remote": rng.choice([None, False, True]),
        "salary_min": rng.choice(AMOUNTS),
        "salary_max": rng.choice(AMOUNTS),
        "currency": rng.choice([None, "usd", "USD", "USD", "USD"]),
        "description": rng.choice([None, "rust", text, text, text]),
        "url": rng.choice([None, "", str(rng.randrange(25))]),
        "scraped_at": _maybe_null(rng, scraped_date),
    }


def _random_skill_counts(rng: random.Random) -> list[tuple]:
    skills = [*TERMS, "Python", "django", "axb", "", "🚀", "￥", *"stuvw"]
    keys = {
        (rng.choice(skills), rng.choice(ROLES), _random_date(rng)) for _ in range(1500)
    }
    counts = [None, 0, -2, 1, 1, 3, 3, 40, 10**12]
    return [(skill, role, rng.choice(counts), day) for skill, role, day in sorted(keys)]


def _key(rng: random.Random, key_id: int) -> dict:
    return api_key(
        key_id,
        created_at=rng.choice(
            [None, _random_timestamp(rng, "1969-12-31", "2023-02-01", "2023-12-01")]
        ),
        last_used=rng.choice([None, at("2020-01-01"), at("2030-01-01")]),
        is_active=rng.choice([None, False, True, True, True]),
        request_count=rng.choice([None, 0, 30, 2**40]),
    )


def _random_log_row(rng: random.Random) -> tuple:
    timestamp = _random_timestamp(
        rng, "1970-01-01", "2023-01-30T12:00", "2023-11-01", "2023-12-14", "2200-01-01"
    )
    key_id = rng.choice([None, 99, *range(-1, 8)])
    status = rng.choice([None, 200, 399, 400])
    endpoint = rng.choice(["", "/a", "/A"])
    return (
        key_id,
        endpoint,
        None,
        status,
        rng.choice(AMOUNTS),
        _maybe_null(rng, timestamp),
    )


def _random_registration(rng: random.Random, key_id: int) -> tuple:
    raw_key = rng.choice(
        [None, "", f"key-{rng.randrange(5, 25)}", f" key-{rng.randrange(9)}"]
    )
    return (
        key_id,
        raw_key,
        rng.choice(NAMES),
        rng.choice(NAMES),
        _maybe_null(rng, at("2024-01-20")),
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    key = rng.choice(["", "", "", "\x1c\u3000", "\u200b"]) + f"key-{rng.randrange(15)}"
    return {
        "request_id": request_id,
        "ts": _random_timestamp(
            rng, "1970-01-01", "2024-01-01", "2024-01-30", "2024-01-30"
        ),
        "presented_key": _maybe_null(rng, key + rng.choice(["", "\x85\n"])),
        "endpoint": rng.choice(["/v1/skills/trending"] * 5 + [""]),
        "method": rng.choice(["GET"] * 5 + ["get"]),
        "status_code": rng.choice([None, 200, 200, 500]),
        "elapsed_ms": rng.choice(
            [None, -0.9, 7.9, INT_MAX + 0.5, 1e10, math.nan, math.inf]
        ),
        "q_role": rng.choice(
            [None, *ROLES, "%", "_", "\\", "\\%", "a\\\\b", "E_B", "O"]
        ),
        "q_weeks": rng.choice([None, None, 1, 7, 52, 52, 53, 0, -INT_MAX]),
        "q_limit": rng.choice([None, None, 1, 3, 50, 50, 51, -1]),
    }


def _random_insert(rng: random.Random, insert_id: int) -> tuple:
    valid_values_by_type = {
        "string": ["", "go", "other", "board-2", str(rng.randrange(99))],
        "boolean": [True, False],
        "int": [0, -INT_MAX - 1],
        "bigint": [1, 5, rng.randrange(99), 2**63 - 1],
        "date": ["2024-01-30", "2024-01-31", "1500-01-01"],
        "timestamp": ["2024-01-30T23:59:59.999999-12:00", "1969-12-31T00:00:00Z"],
    }
    invalid_values = [
        None,
        None,
        "1",
        1.0,
        2**63,
        True,
        [],
        {},
        "2023-02-29",
        "2024-01-30T12:00:00",
    ]
    table = rng.choice(schemas.STORED_TABLES)
    values = {
        column.name: rng.choice(
            valid_values_by_type[column.dataType.simpleString()] * 20 + invalid_values
        )
        for column in table.schema
        if rng.random() < 0.85
    }
    payload = rng.choice([json.dumps(values)] * 12 + [None, "{}", "null", "[]", "{} x"])
    return insert_id, rng.choice([table.name] * 12 + ["", table.name.upper()]), payload


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.1 else value
