"""Synthetic test data for a small shop, covering edge cases and data quality issues."""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq

from fairstars.sources.tables import SCHEMAS
from tests.support import make_arrow_table

DAY = 86_400
START_OF_2021 = 1_609_459_200
START_OF_2024 = 1_704_067_200

# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    " x",
    "x ",
    "X",
    "x",
    '"x"',
    "007",
    "a,b",
    "a\nb",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
USERS = [f"u{i}" for i in range(35)] + EDGE_CASE_IDS
PRODUCTS = [f"p{i}" for i in range(17)] + EDGE_CASE_IDS
RATINGS = [1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0] * 4 + [4.5, 2.5, 0.0, -1.0, 80.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    START_OF_2021 * 1000,
    631_151_999,
    4_102_444_800,
    2**63 - 1,
    -(2**63),
]

RATING_STRINGS = (
    "5| 4.0 |3f|2.0D|+1.0e0|.5e1|4.|NaN|-Infinity|inf|1e999|0x4p0||0".split("|")
)
TIMESTAMP_STRINGS = [
    "1",
    "+2",
    "-3",
    " 4",
    "5.0",
    "",
    "9223372036854775807",
    "9223372036854775808",
    "6,extra,,",
    "\u0667",
]


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    reviews = _generate_reviews(rng)
    return {
        "reviews": reviews,
        "review_uploads": _generate_uploads(rng, reviews),
        "review_feed": _generate_feed(rng),
        "review_changes": _changes(rng, reviews),
        "product_catalog": [
            (
                product,
                rng.choice(["toys", "Toys", "toys ", None]),
                rng.choice(["acme", "", None]),
                f"about {product}",
            )
            for product in [*PRODUCTS[3:], "never reviewed"]
        ],
        "reviewer_labels": [
            (
                user,
                rng.choice([True, False, False, None]),
                to_utc_datetime(START_OF_2024 + rng.randrange(28 * DAY)),
            )
            for user in [*USERS[1::2], "never seen"]
        ],
        "community_members": [
            (
                i,
                rng.choice([*USERS, "u0", "never seen", None]),
                rng.choice(["all", "All", "all ", "", None]),
            )
            for i in range(150)
        ],
    }


def _generate_reviews(rng: random.Random) -> list[tuple]:
    def make_review(product=None, user=None):
        ts = START_OF_2021 + rng.choice(
            [rng.randrange(365 * DAY), rng.randrange(730, 1_110) * DAY]
        )
        return (
            product or rng.choice(PRODUCTS),
            user or rng.choice(USERS),
            rng.choice(RATINGS),
            ts,
        )

    rows = [make_review() for _ in range(420)]
    rows += (
        [make_review(user="u0") for _ in range(200)]
        + [make_review(product="p0") for _ in range(150)]
        + [make_review()] * 40
    )
    rows += [(*make_review()[:3], ts) for ts in EDGE_CASE_TIMESTAMPS * 3]
    rows += [
        tuple(
            None if i == null_index else value for i, value in enumerate(make_review())
        )
        for null_index in [0, 1, 2] * 25
    ]
    rows += [
        ("p1", "nan", math.nan, 1),
        ("p2", "nan", 3.0, 2),
        ("p3", "inf", math.inf, 3),
        ("p4", "inf", 1.0, 4),
    ]
    rows += [
        ("island", "hermit", 3.0, START_OF_2021),
        ("flat", "steady", 4.0, None),
        ("p5", "steady", 4.0, None),
    ]
    # A review ring whose members post exactly two days apart, plus a user who misses that window by one second.
    for product in PRODUCTS[:5]:
        rows += [
            (product, f"ring{i}", 1.0, START_OF_2021 + 999 + i * 2 * DAY)
            for i in range(4)
        ]
        rows.append((product, "outsider", 1.0, START_OF_2021 + 1_000 + 8 * DAY))
    rows += [("p6", user, 5.0, START_OF_2021 + 200 * DAY + 5) for user in USERS[:12]]
    rows += [("relisted", *row[1:]) for row in rows if row[0] == "p7"]
    rows += [("excerpt", *row[1:]) for row in rows if row[0] == "p7"][:6]
    rng.shuffle(rows)
    return rows


def _generate_uploads(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    numeric_format_lines = [
        f"p1,u1,{rating},{ts}" for rating in RATING_STRINGS for ts in TIMESTAMP_STRINGS
    ]
    resent_lines = [
        ",".join(map(str, row)) for row in reviews[:40] if "a\nb" not in row
    ]
    malformed_lines = [
        "",
        ",,,",
        "product,user,rating,ts",
        "p1;u1;5;1",
        '"p,1",u1,5,1',
        ",,5,1",
        "p1,u1,4,5,1",
        "p1,u1,5",
    ]
    files = {
        "spelled.csv": numeric_format_lines,
        "resent.csv": resent_lines,
        "Resent again.csv.gz": rng.sample(resent_lines, len(resent_lines)),
        "broken.csv": malformed_lines,
        "broken with a repeat.csv": malformed_lines + malformed_lines[:1],
        "blank.csv": [""],
    }
    lines = [
        (name, to_utc_datetime(START_OF_2024 + i * DAY), line)
        for i, name in enumerate(files)
        for line in files[name]
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_feed(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(500):
        ts = START_OF_2024 + rng.randrange(6 * 24) * 1_800 + rng.choice([0, 0, 1])
        arrival_ts = ts + rng.choice(
            [0, 0.5, 30, 30, 30, 7_000, 50_000, DAY + 0.9, DAY + 1, 3 * DAY, -0.5]
        )
        product = rng.choice(["p0"] * 20 + [*PRODUCTS, "new product", None])
        user = rng.choice(["u0"] * 30 + [*USERS, "new user", None])
        rating = rng.choice([1.0] * 25 + [*RATINGS, math.nan, -math.inf, None])
        events.append(
            (
                event_id,
                product,
                user,
                rating,
                rng.choice([ts] * 150 + EDGE_CASE_TIMESTAMPS),
                to_utc_datetime(arrival_ts),
            )
        )
    return events + rng.choices(events, k=60)


def _changes(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    changes = []
    for change_id, (product, user, _, ts) in enumerate(
        rng.choices([*reviews[:90], ("new", "pair", 1.0, 5)], k=200)
    ):
        change_type = rng.choice(
            ["upsert"] * 5
            + ["delete", "UPSERT", "Delete", "upsert ", "up\u017fert", "flag", None]
        )
        change_ts = rng.choice([ts, ts, START_OF_2021, START_OF_2024, None])
        changes.append(
            (
                change_id,
                change_type,
                product,
                user,
                rng.choice([*RATINGS[:7], math.nan, None]),
                change_ts,
            )
        )
    return changes + rng.choices(changes, k=20)
