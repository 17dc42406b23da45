"""Small edge-case input tables: a skewed community key, duplicates, ties, boundary values, nulls and malformed data.

All data is synthetic, including the saved tokens and the malformed response bodies.
"""

from __future__ import annotations

import json
import random

START_MS = 1_486_944_000_000
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
HUGE_COUNT = 2**62

NAMES = [
    "zorvath",
    "Zorvath",
    "ZORVATH",
    "quillmere",
    "dot.com",
    "a # b",
    'say "hi", all',
    "caf\u00e9",
    "cafe\u0301",
    "CAF\u00c9",
    "\uff5e wave",
    "\U0001f33f leaf",
    "x" * 300,
    *(f"plain{number}" for number in range(9)),
]
FIELDS = [
    "subscribers",
    "accounts_active",
    "public_traffic",
    "created_utc",
    "quarantine",
    "accounts_active_is_fuzzed",
]
BAD_BODIES = [
    None,
    "",
    " \n",
    "<html>busy</html>",
    "null",
    "7",
    '[{"data":{}}]',
    '{"data":null}',
    '{"Data":{}}',
    '{"error":403}',
    '{"error":[404]}',
    '{"data":{"subscribers":12,"accounts_active":3',
    '{"data":{"subscribers" : 12 ,"accounts_active":3}} x',
    '{"data":{"subscribers":"12","sister":{"subscribers":5,"accounts_active":1234567890123456789},}}',
    '{"data":{"accounts_active":0,"score":NaN}}',
    "{'data':{'subscribers':1}}",
]
NOT_FOUND_BODIES = ['{"error":404}', '{"error": 404.0}', '{"error":"404","data":{}}']
JSON_VALUES = [
    "5",
    "0",
    "1",
    "-3",
    "17.9",
    "-0.5",
    "2e3",
    '"42"',
    '"-7"',
    '"4.5"',
    '""',
    "true",
    "false",
    "null",
]
JSON_VALUES += [
    "9223372036854775807",
    "9223372036854775808",
    "1e30",
    '"true"',
    '"1"',
    "[1]",
    '{"subscribers":1}',
]
SETTINGS = [
    (1, "version", "0.0.1"),
    (2, "build", "1"),
    (4, "a.b", ""),
    (5, "A.b", ' \u00f6 "q"\n'),
    (9, "", None),
]
PEER_TEXTS = [
    None,
    "",
    "n/a",
    "12,480",
    "17.5",
    " 3",
    "3\n",
    "+3",
    "-0",
    "-4",
    "007",
    "true",
    "9" * 22,
    "\u0663",
]


def build(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table."""
    rng = random.Random(seed)
    communities = [
        (2 * index + 1, name, index % 5 != 4) for index, name in enumerate(NAMES)
    ]
    samples = _generate_samples(rng, [row[0] for row in communities])
    peer_names = [*NAMES[:9], "new one", "new two", "late"]
    peers = [
        (50 - index, name, int(index % 4 != 3)) for index, name in enumerate(peer_names)
    ]
    tables = {
        "communities": communities,
        "samples": samples,
        "responses": _generate_responses(rng, first_id=samples[-8][0]),
        "watchlist": _generate_watchlist(rng),
        "store_settings": SETTINGS,
        "saved_responses": _generate_saved_responses(),
        "peer_communities": peers,
        "peer_samples": _generate_peer_samples(rng, samples, [row[0] for row in peers]),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_samples(rng: random.Random, community_ids: list[int]) -> list[tuple]:
    # The last ID is an orphan key that the next registration will assign; the community before it has no samples.
    sampled_ids = [*community_ids[:-1], 4, community_ids[-1] + 1]
    rows = []
    for index, community_id in enumerate(sampled_ids):
        count = 900 if index == 0 else [1, 2, 15, 60, 170, 220][index % 6]
        slots = [slot for slot in range(17 * 48) if not 200 <= slot < 310]
        subscribers, accounts, quarantine = 100, 4, False
        for slot in sorted(rng.choices(slots, k=count)):
            if rng.random() < 0.45:
                subscribers = rng.choice(
                    [100, 100, 200, 400, 999, 1000, 1000 + slot, 0, -1]
                )
                accounts = (
                    0 if index == 9 else rng.choice([4, 4, 4, 5, 6, 12, 15, 40, 0, -2])
                )
            quarantine ^= rng.random() < 0.05
            created_utc = rng.choice(
                [
                    1_200_000_000 + index * 10**7,
                    1_300_000_000,
                    0,
                    -5,
                    HUGE_COUNT,
                    1_487_500_000,
                ]
            )
            reading = [
                HUGE_COUNT if index == 8 else subscribers,
                accounts,
                index % 2 == 0,
                created_utc,
                quarantine,
                accounts < 6,
            ]
            ts_ms = (
                START_MS
                + slot * 30 * MINUTE
                + rng.choice([0, 0, 0, -1, 1, 2 * MINUTE, 2 * MINUTE + 1])
            )
            for _ in range(60 if len(rows) == 0 else rng.choice([1] * 12 + [2, 3])):
                rows.append(
                    (
                        community_id,
                        ts_ms,
                        *(None if rng.random() < 0.05 else value for value in reading),
                    )
                )
    rows.sort(
        key=lambda row: row[1] + rng.choice([0] * 20 + [HOUR, 3 * HOUR, DAY, 4 * DAY])
    )
    return [(5_000_000_000 + 3 * index, *row) for index, row in enumerate(rows)]


def _generate_valid_body(rng: random.Random) -> str:
    members = [
        f'"{name}":{rng.choice(JSON_VALUES)}' for name in FIELDS if rng.random() < 0.9
    ]
    members += [
        f'"{name}":{rng.choice(JSON_VALUES)}'
        for name in ("Title", "a.b", "")
        if rng.random() < 0.3
    ]
    members += [
        '"title":' + json.dumps(rng.choice([" padded ", "\U0001f33f", 'a "b"\n']))
    ] * (rng.random() < 0.5)
    return rng.choice(
        ['{"data":{%s}}' % ",".join(members)] * 12
        + [' {"data":{}}\n', '{"data":[]}', '{"data":0}']
    )


def _generate_responses(rng: random.Random, first_id: int) -> list[tuple]:
    names = [*NAMES, "newcomer", " zorvath", "stranger"]
    rows = []
    ts_ms = START_MS + 18 * DAY - 40 * MINUTE
    for index in range(700):
        name = NAMES[0] if index % 3 == 0 else rng.choice(names)
        ts_ms += rng.choice(
            [0, 1, 500]
            if 100 < index < 260
            else [0, 1000, MINUTE - 1, MINUTE, 2 * MINUTE]
        )
        status = 200
        content_type = rng.choice(["application/json"] * 4 + [None, "TEXT/HTML"])
        body = _generate_valid_body(rng)
        random_value = rng.random()
        if random_value < 0.12:
            status, content_type = rng.choice(
                [(500, None), (503, "application/json"), (200, "text/html")]
            )
            body = rng.choice([body, *NOT_FOUND_BODIES])
        elif random_value < 0.36:
            status = rng.choice([200, 404, 499])
            body = rng.choice(BAD_BODIES)
        elif random_value < 0.39 and (name != NAMES[0] or index > 500):
            body = rng.choice(NOT_FOUND_BODIES)
        row = (
            first_id + index,
            name,
            ts_ms - rng.choice([0] * 30 + [DAY]),
            status,
            content_type,
            body,
        )
        rows += [row] * (40 if index == 50 else rng.choice([1] * 9 + [2]))
    return rows


def _generate_watchlist(rng: random.Random) -> list[tuple]:
    padding = ["", "", " ", "\t", "\u00a0", "\u3000", "\ufeff", "\u2028", "\v"]
    lines = [
        *NAMES[:15],
        "newcomer",
        "Newcomer",
        "two  words",
        "tail#",
        "\u200bzero width",
        "",
        "# note",
        "#hidden",
    ]
    padded = [
        rng.choice(padding) + line + rng.choice(padding)
        for line in rng.choices(lines, k=90)
    ]
    return [(3 * index + 2, line) for index, line in enumerate(padded)]


def _generate_saved_responses() -> list[tuple]:
    request = {
        "path": "/r/a/about/about",
        "headers": {"Authorization": "bearer MADE-UP-TOKEN"},
    }
    documents = [
        {
            "request": request,
            "status": 200,
            "headers": {"content-type": "a/b"},
            "content": ' "cut\n',
            "error": {},
        },
        {"request": request, "status": 403, "headers": {}, "content": {"error": 403}},
        {
            "request": {"path": "/r//about"},
            "status": "200",
            "headers": {"content-type": 5},
        },
        {"request": {}, "content": "", "error": None},
        {
            "request": {"path": "/r/about"},
            "status": 2**40,
            "headers": {"Content-Type": "a"},
        },
        {"request": None, "status": 200.5},
        {"error": "login_refused", "status": 401, "content": "no"},
        [{"request": request}],
        None,
    ]
    contents = [json.dumps(document, indent=2) for document in documents]
    contents += [contents[0][:-9], contents[0] + "}", ""]
    file_names = [f"data/{START_MS + index}.txt" for index in range(len(contents) - 3)]
    return list(
        zip(
            ["data/12.txt.bak", f"data/{'9' * 20}.txt", "notes.txt", *file_names],
            contents,
            strict=True,
        )
    )


def _generate_peer_samples(
    rng: random.Random, samples: list[tuple], peer_ids: list[int]
) -> list[tuple]:
    rows = []
    for index in range(600):
        _, community_id, ts_ms, *_ = rng.choice(samples)
        peer_id = (
            50 - community_id // 2
            if community_id % 2 and community_id < 18
            else rng.choice([*peer_ids, 99])
        )
        ts_ms += rng.choice([0, 0, 0, 1, MINUTE, -MINUTE, 550_000, -550_000, 550_001])
        valid_values = [
            rng.choice(options)
            for options in (
                ["100"],
                ["4", "5"],
                ["0"],
                ["1300000000"],
                ["0", "1"],
                ["1"],
            )
        ]
        reading = [
            rng.choice(PEER_TEXTS) if rng.random() < 0.15 else value
            for value in valid_values
        ]
        rows.append((7 * index + 1, peer_id, ts_ms, *reading))
    return rows
