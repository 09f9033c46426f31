"""A small, fully synthetic test dataset covering the edge cases the input formats allow.

The data is skewed: one account is on each side of about a third of the edges, and one pair has a third of the events.
It includes nulls, duplicates, ties, extreme IDs, a long chain, sink components and a link farm.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithgraph.sources.dataset import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)
HUB, SECOND_HUB = 0, 2**63 - 1
USERS = [-(2**63), -7, 2**53 + 1, *range(1, 118)]
CHAIN_USERS = list(range(1000, 1014))
LINK_FARM_USERS = list(range(2000, 2005))

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Synthetic test input with deliberately malformed lines.
GRAPH_LINES = [
    *("\ufeff70\t71", "", " \t ", "5", "5\t", "\t5", "5\t\t6", "5 6", "5,6"),
    *("7.0\t1", "1e3\t1", '"1"\t2', '3\t"4', "１\t2"),
    *(
        "9223372036854775808\t1",
        "follower\tfollowee",
        "# note",
        "x\t",
        "1\t2\u0085",
        "\x0b1\t2",
        " \t5",
        "+\t-",
    ),
    *(
        "007\t+8",
        " 7 \t 8 \tsurplus",
        "-0\t00000000000000000000009",
        "7\t8",
        "a\tÉ",
        "A\t\U0001f600",
        "b\tＡ",
    ),
]
TOPIC_LINES = [
    *(
        "",
        "7\t3\t-.5\t3.",
        "007\t1.2E1\t\t \tsurplus",
        "8\tNaN\tInfinity\t-Infinity",
        "9\t4,2\tn/a\tinf",
        "9",
    ),
    *(
        "10\t1d\t0x10\t+NaN",
        "11\t1e999\t.\t1e",
        "\t4\t4\t4",
        "user\tgames\tmovies\tmusic",
        " 12 \t 3.5 \t+3\t３",
    ),
]
RESULT_LINES = {
    "ranks_expected": [
        "1\t0.5",
        "2\t0.25",
        "3\t0.1",
        "4\t0.1",
        "5\tNaN",
        "6",
        "7\t1e-1",
        "8\t0.2",
        "8\t0.2",
        "x 1",
    ],
    "ranks_actual": [
        " 01  0.500009 x",
        "2\t0.25002",
        "4\t0.1",
        "4\t0.1",
        "5\tNaN",
        "6\t0.1",
        "7 .1",
        "9\t0.3",
        "",
    ],
    "recs_expected": [
        "1\t2\t5.6",
        '2\t""\t""',
        "3\t3\t4.0",
        "4\t1\t3.0",
        "5\t1\t3.0",
        "6\t1\t3.0",
    ],
    "recs_actual": [
        "1\t2\t5.600",
        '2\t""\t""',
        "3 3 4.0",
        "4\t1\t3.0 ",
        "6\t1\t3.0",
        "6\t2\t3.0",
        '""\t1\t1',
        "7",
    ],
}


def write_table(
    output_dir: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    columns = {
        field: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (field, dtype) in enumerate(fields)
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), output_dir / (file_name or f"{table_name}.parquet")
    )


def _edges(rng: random.Random) -> list[tuple]:
    community_edges = [
        (user, USERS[i // 8 * 8 + rng.randrange(8)])
        for i, user in enumerate(USERS)
        for _ in range(2)
    ]
    hub_edges = [(user, HUB) for user in USERS] + [(HUB, user) for user in USERS[:100]]
    hub_edges += [(user, SECOND_HUB) for user in USERS[40:80]] + [
        (SECOND_HUB, user) for user in USERS[70:]
    ]
    link_farm_edges = [
        (bot, user) for bot in LINK_FARM_USERS for user in USERS[:10]
    ] + [(LINK_FARM_USERS[0], 30), (LINK_FARM_USERS[1], 31), (LINK_FARM_USERS[1], 32)]
    small_component_edges = [
        (500, 501),
        (501, 502),
        (502, 500),
        (510, 510),
        (520, 521),
        (521, 520),
        (521, 500),
        (3, 520),
        (4, 530),
    ]
    edges = [
        *community_edges,
        *hub_edges,
        *link_farm_edges,
        *small_component_edges,
        *zip(CHAIN_USERS, CHAIN_USERS[1:]),
        (HUB, HUB),
    ]
    return edges + rng.choices(edges, k=80) + [(None, 1), (9999, None), (None, None)]


def _profiles(rng: random.Random) -> list[tuple]:
    frequencies = [None, -1.0, 0.5, 2.0, 2.9, 3.0, 3.0, 4.0, 4.5, 5.0, 7.25]
    user_ids = [HUB, SECOND_HUB, *USERS[:-10], *USERS[:15], 500, 510, 8888]
    rows = [(user, *rng.choices(frequencies, k=3)) for user in user_ids]
    rows += [
        (user, 9.0 if user == CHAIN_USERS[0] else 3.0, 0.0, None)
        for user in CHAIN_USERS
    ]
    return [
        *rows,
        (501, math.nan, 1.0, 3.0),
        (502, 3.0, math.inf, -math.inf),
        (520, None, None, None),
        (None, 9, 9, 9),
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    def sample_timestamp() -> datetime:
        return START + timedelta(
            days=rng.choice([0, 1, 2, 4, 9]), minutes=rng.randrange(0, 1440, 30)
        )

    event_types = ["follow"] * 6 + ["unfollow"] * 3 + ["mute", "Follow", None]
    events = [
        (
            *rng.choices([HUB, *USERS[:9], 7777], k=2),
            rng.choice(event_types),
            sample_timestamp(),
        )
        for _ in range(120)
    ]
    events += [
        (*rng.sample([1, HUB], 2), rng.choice(event_types[4:8]), sample_timestamp())
        for _ in range(120)
    ]
    for step in range(24):
        offset = timedelta(minutes=10 * step, microseconds=step > 11)
        events.append(
            (5, USERS[step % 9], "follow", START + timedelta(hours=23) + offset)
        )
    events += [
        (600, 601, "follow", START),
        (601, 600, "follow", START),
        (601, 600, "follow", START + timedelta(days=1)),
        (602, 603, "follow", START),
        (603, 602, "follow", START + timedelta(days=1, microseconds=1)),
        (510, 510, "unfollow", START + timedelta(days=2)),
        (604, 605, "unfollow", START + timedelta(days=7)),
        (None, 1, "follow", START),
        (1, None, "unfollow", START),
    ]
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 1, -2, 24, 25, 100)]
    event_ids = rng.sample(range(-5, 1000), len(events))
    rows = [
        (
            event_id,
            *event,
            event[-1] + rng.choice(delays[:6] if event[0] in (5, 601) else delays),
        )
        for event_id, event in zip(event_ids, events)
    ]
    return [*rows, *rng.choices(rows, k=30), *[(2000, 1, 2, "follow", None, START)] * 2]


def _generate_updates(rng: random.Random) -> list[tuple]:
    topics = ["games", "movies", "music", "music", "Music", "cinéma", "", None]
    frequencies = [None, 0.0, 2.5, 3.0, 6.0, 8.0, math.nan]
    rows = []
    for update_id in range(150):
        event_time = START + timedelta(days=rng.randrange(3))
        user = rng.choice([HUB, HUB, HUB, 7777, None, *USERS[:8]])
        arrival_time = event_time + timedelta(hours=rng.choice([0, 0, 60]))
        rows.append(
            (
                update_id,
                user,
                rng.choice(topics),
                rng.choice(frequencies),
                event_time,
                arrival_time,
            )
        )
    return [*rows, *rng.choices(rows, k=20), (999, 1, "games", 9.0, None, START)]


def _number_lines(file_name: str, lines: list[str]) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    edges, profiles = _edges(rng), _profiles(rng)
    edge_lines = [f"{follower}\t{followee}" for follower, followee in edges]
    profile_lines = [
        "\t".join("" if value is None else str(value) for value in row)
        for row in profiles
    ]
    auxiliary_files = {
        ".part-1.tmp": "1\t0.9",
        "part-1.crc": "2\t0.9",
        "_SUCCESS": "3\t0.9",
        "_extra": "77\t0.9",
    }
    return {
        "follow_edges": edges,
        "topic_profiles": profiles,
        "follow_events": _generate_events(rng),
        "profile_updates": _generate_updates(rng),
        "user_scores": [
            *(
                (
                    user,
                    rng.choice([None, 0.0, -1.0, math.nan, math.inf, 0.5, 2.0, 900.0]),
                )
                for user in USERS * 2
            ),
            *((HUB, 3.0), (530, 4.0), (8888, 5.0), (None, 6.0)),
        ],
        "account_reviews": [
            *((bot, "farm") for bot in LINK_FARM_USERS),
            *(
                (HUB, "bot"),
                (HUB, "bot"),
                (HUB, "unclear"),
                (1, "farm"),
                (1, None),
                (2, "bot"),
                (2, "genuine"),
            ),
            *(
                (3, "Bot"),
                (4, "genuine"),
                (9999, "bot"),
                (12345, "farm"),
                (None, "bot"),
                (None, "genuine"),
            ),
        ],
        "watchlists": [
            *(
                ("big", HUB),
                ("big", HUB),
                ("big", SECOND_HUB),
                ("Big", 3),
                ("Big", 90),
                ("Big", None),
            ),
            *(
                ("chain", CHAIN_USERS[0]),
                ("chain", 8888),
                ("gone", 8888),
                ("dead end", 530),
                ("farm", LINK_FARM_USERS[0]),
            ),
        ],
        "follow_lines": _number_lines("graph 1+a%20.tsv", edge_lines)
        + _number_lines("_odd:[2].gz", GRAPH_LINES),
        "topic_lines": _number_lines("topics.tsv", ["1\t9\t9\t9", *profile_lines])
        + _number_lines(".odd", TOPIC_LINES),
        "result_lines": [
            *(
                (dir_name, *row)
                for dir_name, lines in RESULT_LINES.items()
                for row in _number_lines("part-1", lines)
            ),
            *(
                (f"{result_type}_actual", name, 1, line)
                for result_type in ("ranks", "recs")
                for name, line in auxiliary_files.items()
            ),
        ],
    }


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset directory and return its path. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(output_dir, table_name, tables.get(table_name, []))
    return str(output_dir)
