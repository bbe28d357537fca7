"""Input tables sampled from small pools of edge-case values to force ties and key collisions.

The data is skewed: one user and one domain account for a third of all events. All of it is
synthetic, including the corrupted payloads and lines.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.building import utc_time, make_event, encode_payload, make_record

# The last two sort differently by code point than by UTF-16 code unit.
DOMAINS = ["a.example"] * 4 + [
    "b.example",
    "B.example",
    "b.example ",
    "",
    None,
    "ｚ.example",
    "😀",
]
USER_IDS = [1] * 15 + [None, None, 0, -5, 2**63 - 1, *range(2, 27)]
NAMES = ["Ada", "ada", "Ada ", "", "Zoë", "Zoë", "名前", "ｚ", "😀", None]
TITLES = [
    "T",
    "t",
    "Talk:T",
    "Talk:",
    ":T",
    "A:B:C",
    "B:C",
    "",
    None,
    'say "\\"',
    "a  b c\n",
]
PAGE_IDS = [
    *map(str, range(12)),
    "007",
    "+7",
    "-3",
    " 7",
    "7\n",
    "7.0",
    "٣",
    "",
    str(2**63),
    None,
]
NAMESPACES = [0, 0, 1, 1, 14, -1, 2**31, None]
GROUPS = [None, [], ["user"], ["user", "User", "user"], [None, "bot"], [""]]
FLAGS = [True, False, False, None]
OFFSETS_WITHIN_HOUR = [timedelta(minutes=m) for m in (0, 0, 1, 2, 3, 10, 30, 33)] + [
    timedelta(microseconds=step) for step in (1, -1)
]
DELAYS = [timedelta(hours=h) for h in (0, 0, 0, 1, 6, 7, 30)] + [
    timedelta(microseconds=-1500)
]
BAD_TIMES = ["unknown", 1706648400, "2024-01-30", "2024-02-30T01:00:00Z"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    "{'page_id': 1}",
    "[{}]",
    "{} {}",
    "{},{}",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "feed_lines": _random_feed_lines(rng),
        "topic_records": _random_topic_records(rng),
        "page_events": _random_page_events(rng),
        **_random_serving_tables(rng),
        **_random_requests(rng),
        **_random_statistics(rng),
    }


def _random_time(rng: Random, start: str, hours: int) -> datetime:
    """Sample a timestamp from ``hours`` hours beginning at ``start``, skewed toward the end."""
    hour = rng.choice([rng.randrange(hours), hours - 2, hours - rng.randint(1, 8)])
    return utc_time(start) + timedelta(hours=hour) + rng.choice(OFFSETS_WITHIN_HOUR)


def _random_event(rng: Random, event_time: datetime) -> dict:
    choice = rng.choice
    user_id = choice(USER_IDS)
    event = make_event(
        time=choice([event_time] * 15 + [None]),
        domain=choice(DOMAINS),
        user=user_id,
        name=choice([f"User {user_id}"] * 9 + [choice(NAMES)]),
        bot=choice(FLAGS),
        title=choice(TITLES),
        event_id=choice([None, "", *map(str, rng.sample(range(150), 12))]),
        page_id=choice(PAGE_IDS),
        page_namespace=choice(NAMESPACES),
        page_is_redirect=choice([True, *FLAGS]),
        rev_minor_edit=choice(FLAGS),
        rev_len=choice([None, 0, rng.randrange(10_000)]),
        comment=choice(
            [None, "", "]] [[T", *[f"to [[{choice(TITLES)}]] not [[T]]"] * 9]
        ),
    )
    event["meta"]["uri"] = choice([None, "https://a.example/1", "https://a.example/2"])
    event["performer"] |= {
        "user_groups": choice(GROUPS),
        "user_edit_count": choice([None, 3, 40]),
    }
    return event | choice([{}] * 20 + [{"meta": None}, {"performer": None}])


def _random_message(rng: Random, event_time: datetime) -> str | None:
    """Generate a JSON event that is occasionally mistyped, truncated or otherwise malformed."""
    choice = rng.choice
    event = _random_event(
        rng, event_time.astimezone(timezone(timedelta(hours=choice([0, 0, 5.5, -8]))))
    )
    if event["page_id"] in PAGE_IDS[:12] and rng.random() < 0.8:
        event["page_id"] = int(event["page_id"])
    if rng.random() < 0.15 and event["meta"] and event["performer"]:
        parent, field, value = choice(
            [
                (event, "page_namespace", choice(["main", "1", 1.5, 2**64])),
                (event["meta"], "dt", choice(BAD_TIMES)),
                (event["performer"], "user_id", choice(["hidden", "5", 2**63, [1]])),
                (event["performer"], "user_is_bot", choice(["true", 1])),
                (event, "unheard_of", choice([None, 1, {"a": [1]}])),
                (event, "performer", "nobody"),
            ]
        )
        parent[field] = value
    text = encode_payload(event, ensure_ascii=choice([True, False])).decode()
    return choice(
        [text] * 25
        + [
            f" {text} ",
            text[:-1],
            text[:70],
            f"{text} and more",
            choice(MALFORMED_PAYLOADS),
        ]
    )


def _random_topic_records(rng: Random) -> list[dict]:
    rows, next_offset = [], [0, 2**16 - 40, 2**40]
    for _ in range(700):
        event_time = _random_time(rng, "29 16:00", 35)
        partition = rng.randrange(3)
        next_offset[partition] += rng.choice([1] * 12 + [2, 7, 2**17])
        ingest_ts = event_time + rng.choice(DELAYS)
        rows.append(
            make_record(
                _random_message(rng, event_time),
                next_offset[partition],
                ingest_ts,
                partition,
            )
        )
    rows[0]["record_key"] = "schlüssel".encode()
    rng.shuffle(rows)
    return rows


def _random_page_events(rng: Random) -> list[dict]:
    rows = []
    for record_id in range(800):
        event_time = _random_time(rng, "17 00:00", 60)
        ingest_ts = event_time + rng.choice(DELAYS)
        rows.append(
            {
                "record_id": record_id,
                "ingest_ts": ingest_ts,
                **_random_event(rng, event_time),
            }
        )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _random_feed_lines(rng: Random) -> list[tuple]:
    choice = rng.choice

    def random_position() -> dict:
        position_field = choice(["timestamp"] * 3 + ["offset"])
        return {
            "topic": choice(["east", "east", "East", 1, None]),
            "partition": choice([0, 0, 1, "0", 2**31]),
            position_field: choice([0, 999, 1706635846999, -1, 1.5, "7", 10**15]),
        }

    def random_line() -> str:
        prefix = choice(["data: "] * 8 + ["data:", " data:\t ", "DATA: ", " data: "])
        positions_json = json.dumps(
            [random_position(), choice([random_position(), 5, None]), random_position()]
        )
        return choice(
            [prefix + (_random_message(rng, _random_time(rng, "30 17:00", 10)) or "")]
            * 6
            + [
                f"id: {positions_json}",
                f"id:{positions_json}",
                choice(["id", "id:", "id: {}", f"id: {positions_json[:-1]}"]),
            ]
            + [
                "",
                "",
                choice(["  ", ":ok", "data", "event: error", "event:", "event:  wide"]),
            ]
        )

    return [
        (3 * i, choice([1, 1, 2, 7]), utc_time("30 22:00"), random_line())
        for i in range(700)
    ]


def _random_serving_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice
    user_keys = {
        (choice(USER_IDS) or 0, _random_time(rng, "29 16:00", 35)): None
        for _ in range(250)
    }
    page_keys = {
        (rng.randrange(-1, 10), choice(DOMAINS[:-1]) or ""): None for _ in range(45)
    }
    return {
        "stored_users": [
            (
                user_id,
                choice(["Ada", choice(NAMES)]),
                choice([None, *range(14)]),
                ingest_ts,
            )
            for user_id, ingest_ts in user_keys
        ],
        "stored_pages": [
            (
                page_id,
                choice([None, "https://a.example/1"]),
                choice(TITLES),
                domain,
                choice([0, 1, None]),
            )
            for page_id, domain in page_keys
        ],
    }


def _random_requests(rng: Random) -> dict[str, list]:
    choice = rng.choice
    arguments = [*PAGE_IDS, *DOMAINS, "²", " ", "0" * 30 + "1", str(2**63 - 1), "99"]
    lookups = [
        (kind, argument)
        for kind in ("page", "user", "domain", "Page")
        for argument in arguments
    ]
    valid_bounds = [
        None,
        "",
        "2024-01-30T21:00:00Z",
        "2024-01-31T01:00:00Z",
        "2024-01-29T18:30:00Z",
    ]
    valid_bounds += ["1970-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    invalid_bounds = [
        "2024-02-30T00:00:00Z",
        "2024-01-30T24:00:00Z",
        "2024-1-30T01:00:00Z",
        "2024-01-30",
    ]
    ranges = [(start, end) for start in valid_bounds for end in valid_bounds]
    ranges += [(start, None) for start in invalid_bounds] + [
        (None, "2024-01-30T21:00:00Z\n")
    ]
    reports = [("users", *bounds) for bounds in ranges]
    reports += [
        (kind, None, None) for kind in ("hourly_stats", "bot_stats", "top_users", "x")
    ] * 12
    return {
        "lookup_requests": [
            (i, utc_time("30 22:00"), *request) for i, request in enumerate(lookups)
        ],
        "report_requests": [
            (
                i,
                choice([utc_time("31 00:00"), _random_time(rng, "30 00:00", 30)]),
                *request,
            )
            for i, request in enumerate(reports)
        ],
    }


def _random_statistics(rng: Random) -> dict[str, list]:
    choice = rng.choice

    def random_table(window_hours: int, make_entry) -> list[tuple]:
        return [
            (
                str(hour),
                str(hour + window_hours),
                choice([None, [], *[[make_entry(), None, make_entry()]] * 3]),
            )
            for hour in rng.sample(range(24), 19)
        ]

    def domain_count_factory(count_field: str):
        return lambda: {"domain": choice(DOMAINS), count_field: choice([None, 0, 5])}

    def random_user() -> dict:
        titles = choice([None, [], rng.sample(TITLES, 3)])
        return {
            "user_id": choice(USER_IDS),
            "user_name": choice(NAMES),
            "page_titles": titles,
        }

    return {
        "stats_created_pages": random_table(1, domain_count_factory("created_pages")),
        "stats_domains": random_table(6, domain_count_factory("created_by_bots")),
        "stats_users": random_table(6, random_user),
    }
