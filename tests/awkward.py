"""Small synthetic test tables with hot keys, ties and invalid values."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
RATINGS_SCHEMA = {
    "seq": LONG,
    "user_id": TEXT,
    "parent_asin": TEXT,
    "rating": DOUBLE,
    "timestamp_ms": LONG,
}
LINES_SCHEMA = {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT}
SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "new_ratings": RATINGS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "interactions": {
        "seq": LONG,
        "user_idx": LONG,
        "item_idx": LONG,
        "rating": DOUBLE,
        "timestamp_ms": LONG,
    },
    "user_factors": {"user_idx": LONG, "factors": pa.list_(DOUBLE)},
    "item_factors": {"item_idx": LONG, "factors": pa.list_(DOUBLE)},
    "singular_values": {"factor": LONG, "sigma": DOUBLE},
    "recommendations": {
        "run_id": LONG,
        "user_idx": LONG,
        "item_idx": LONG,
        "rec_rank": LONG,
        "predicted_score": DOUBLE,
    },
    "model_runs": {
        "run_id": LONG,
        "run_name": TEXT,
        "model_name": TEXT,
        "factors": LONG,
        "top_k": LONG,
    },
}

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "NA",
    "007",
    "7",
    "u10",
    "u2",
    "U2",
    ' a,"b" ',
    "x\ny",
    "\\",
    "Ｕ",
    "𝐔",
]
EDGE_CASE_RATINGS = [None, NAN, -1.0, 0.0, 0.5, 2.5, 5.5, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    0,
    -1,
    -(10**17),
    10**17,
    -2208988800000,
    1_600_000_000,
]
START_MS = 1_609_459_200_000
HALF_HOUR_MS = 1_800_000
DAY_MS = 86_400_000

USERS = [-5, 2**62, *range(0, 96, 2)]
ITEMS = [-3, 2**63 - 1, *range(1, 150)]
HOT_USER, HOT_ITEM = USERS[3], ITEMS[4]


def write_tables(folder: Path, seed: int = 7, empty: bool = False) -> None:
    rng = random.Random(seed)
    ratings = _generate_ratings(rng, range(10, 3010, 5))
    new_ratings = _generate_ratings(rng, range(4000, 4150)) + [
        (5000, "fresh", "novel", 4.0, START_MS)
    ]
    tables = {
        "ratings": ratings,
        "new_ratings": new_ratings + new_ratings[:20] + ratings[-15:],
        "rating_lines": _assign_line_ids(CSV_FILES),
        "review_lines": _assign_line_ids(
            {
                "a.jsonl": _generate_reviews(rng, ratings),
                "b c/ä.jsonl": EDGE_CASE_REVIEWS,
            }
        ),
        "interactions": _generate_interactions(rng),
        "user_factors": _vectors(rng, [*USERS[:-4], 999]),
        "item_factors": _vectors(rng, ITEMS[:100]),
        "singular_values": [(factor, 8 - factor // 2 / 4) for factor in range(50)],
        "recommendations": _generate_recommendations(rng),
        "model_runs": [
            (1, "a", "SVD", 50, 10),
            (2, None, 'x, "y"', None, None),
            (3, "c", "", 5, 3),
            (9, "d", None, 1, 1),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        records = [] if empty else [dict(zip(SCHEMAS[name], row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            folder / f"{name}.parquet",
        )


def _random_rating(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_RATINGS)
        if rng.random() < 0.15
        else float(rng.randint(1, 5))
    )


def _random_timestamp(rng: random.Random) -> int | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return (
        START_MS
        + rng.randint(-3, 9) * 7 * DAY_MS
        + rng.randint(0, 3) * HALF_HOUR_MS
        + rng.randint(0, 1)
    )


def _generate_ratings(rng: random.Random, seq_range: range) -> list[tuple]:
    users = EDGE_CASE_IDS + [f"user{n}" for n in range(40)] + ["busy"] * 27
    items = EDGE_CASE_IDS + [f"item{n}" for n in range(25)] + ["hit"] * 20
    return [
        (
            seq,
            rng.choice(users),
            rng.choice(items),
            _random_rating(rng),
            _random_timestamp(rng),
        )
        for seq in seq_range
    ]


def _generate_interactions(rng: random.Random) -> list[tuple]:
    pairs = {(HOT_USER, item) for item in ITEMS}
    for user in USERS:
        pairs |= {
            (user, item)
            for item in [HOT_ITEM, *rng.sample(ITEMS[:70], rng.randint(0, 9))]
        }
    pairs |= {
        (similar_user, item)
        for similar_user in (201, 202, 203)
        for item in ITEMS[10:16]
    }
    pairs |= {(204, item) for item in ITEMS[11:17]}
    pairs |= {(300 + n, 300 + n + offset) for n in range(6) for offset in (0, 1)}
    shuffled_pairs = rng.sample(sorted(pairs), len(pairs))
    ratings = [INFINITY, -INFINITY, *(_random_rating(rng) for _ in shuffled_pairs)]
    return [
        (3 * n, *pair, ratings[n], _random_timestamp(rng))
        for n, pair in enumerate(shuffled_pairs)
    ]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[0.0] * 50]
    for _ in ids[1:]:
        scale = rng.choice([1, 1, 1, 8])
        new_vector = [scale * rng.randint(-64, 64) / 256 for _ in range(50)]
        vectors.append(rng.choice(vectors[:4]) if rng.random() < 0.2 else new_vector)
    return list(zip(ids, vectors))


def _generate_recommendations(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id, first_rank, rank_step in [(1, 1, 1), (2, 0, 10), (3, 5, 0), (4, 1, 1)]:
        for user in [HOT_USER, 777, *rng.sample(USERS, 30)]:
            for position in range(150 if user == HOT_USER else rng.randint(1, 22)):
                score = rng.choice([None, NAN, -INFINITY, 0.5, rng.random()])
                rows.append(
                    (
                        run_id,
                        user,
                        rng.choice([*ITEMS[:40], 888]),
                        first_rank + position * rank_step,
                        score,
                    )
                )
    return rows + rows[:30]


def _assign_line_ids(files: dict[str, list[str]]) -> list[tuple]:
    """Assign line IDs that increase within each file and interleave across files."""
    return [
        (line_index * len(files) + file_index, name, line)
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]


def _generate_reviews(rng: random.Random, ratings: list[tuple]) -> list[str]:
    lines = []
    for _, user, item, _, timestamp_ms in rng.sample(ratings, 120):
        lag = rng.choice([0, DAY_MS, -DAY_MS, DAY_MS + 1, -DAY_MS - 1])
        review = {
            "user_id": user,
            "parent_asin": item,
            "rating": rng.choice([1, 4, 5.0]),
        }
        lines.append(
            json.dumps(
                review
                | {
                    "timestamp": timestamp_ms and timestamp_ms + lag,
                    "verified_purchase": True,
                }
            )
        )
    return lines


# Synthetic CSV files with deliberately malformed lines.
CSV_FILES = {
    "plain.csv": [
        "",
        "user_id,parent_asin,rating,timestamp",
        "NA,007,4.5,-5",
        " u , i ,NA,NaN",
        '"a,""b""","",.5,"12"',
        ",,,",
        "u,i,five,1",
        "u,i, 4,1",
        "u,i,4,1.0",
        "u,i,4,+1",
        "u,i,4,9223372036854775808",
        "u,i,Infinity,1",
        "u,i,4",
        "u,i,4,1,extra",
        '"open,i,4,1',
        '"a"b,i,4,1',
        " ",
        "user_id,parent_asin,rating,timestamp",
        f'"{"x," * 20_000}",i,10,1',
    ],
    "other order/ü.csv": [
        '"rating",note,user_id,rating,',
        "3,x,01,bad,",
        "3,x,01,bad,",
        "1e0,,2,NaN,",
    ],
    "header only.csv": ["user_id,parent_asin"],
    "": ["parent_asin", "00", '""'],
}

EDGE_CASE_REVIEWS = [
    "",
    " \t ",
    "not json",
    "[1, 2]",
    "null",
    '{"user_id": "cut',
    '{"user_id": "a"} trailing',
    '{"user_id": "a"}, {"user_id": "b"}',
    '{"user_id": "a"}]',
    "{}",
    ' {"user_id": 7, "parent_asin": "hit", "rating": "5", "timestamp": 1.0, "title": ["x"], "images": {}} ',
    '{"user_id": "\\u00e9\\n", "parent_asin": "007", "rating": 1e1, "timestamp": -3, "text": "", "images": []}',
    '{"User_id": "x", "helpful_vote": 99999999999999999999, "verified_purchase": "true", "never": null}',
    '{"images": [{"url": "a", "width": 1}, {"url": 5}, 3, null, {"width": 2.5}, {"url": "b"}]}',
    '{"deep": {"er": {"est": [[{"leaf": true}], {"leaf": false}]}}, "deep.er": {}}',
]
