"""Small synthetic test tables that consist mostly of edge cases.

Values are drawn from short lists to produce duplicate keys, tied timestamps and boundary values.
The hit log is skewed towards one campaign, one session and one member.
"""

import random
from datetime import date, datetime, timedelta

from pacekeeper.functions.dates import date_to_datekey
from tests.support import AGE, Row, forecast, make_hit

NAN, INFINITY = float("nan"), float("inf")

SKEWED_CAMPAIGN = "Giant 2024"
CAMPAIGNS = [
    SKEWED_CAMPAIGN,
    f"{SKEWED_CAMPAIGN} Survey Control",
    f"{SKEWED_CAMPAIGN} Survey Control Survey Control",
    "Survey Control first",
    "Orphan Survey Control",
    " Survey Control",
    'Q1, "Refresh" 50%/Copay',
    "Santé 健康 \U0001f48a",
    "Santé 健康 Ａ",
    "two\nlines",
    "x" * 300,
    "",
    "  ",
    *(f"Plain {letter}" for letter in "ABCDEFGHIJKL"),
]
PAUSED_CAMPAIGNS = [f"Often paused {number:02d}" for number in range(0, 99, 11)]
UNMATCHED_CAMPAIGN_NAMES = [
    "giant  2024 ",
    "Giant 202",
    "Giant 20245",
    "Gaint 2024",
    "Plain Z",
    "Santé 健康 ?",
]
UNMATCHED_CAMPAIGN_NAMES += ["x" * 299, "x" * 150 + "y" + "x" * 149, "x" * 298]
CATEGORIES = [
    "Cardiology",
    "Cardiology",
    "cardiology",
    "Cardiology ",
    "Sleep",
    "cm",
    "Pain",
    None,
]
MONITORS = [
    "10 bizhr, 5w avg",
    "10 bizhr, 5w avg",
    "7d, 5w avg",
    "7D, 5W AVG",
    "other",
    None,
]
LABEL_CATEGORIES = [
    "Manufacturer",
    "Manufacturer",
    "Manufacturer",
    "Manufacturer ",
    "Format",
    None,
]
SIMPLE_RULES = [
    f"{AGE}%100 >= {threshold}" for threshold in (0, 10, 20, 35, 60, 99, 100)
]
RULES = [
    *SIMPLE_RULES,
    None,
    "",
    "Age() >= 18",
    f"{AGE}%100<05",
    f"{AGE}%0100 <= 000",
    f"{AGE}%1000 > 999",
    f"{AGE}%1000\n>\t500 AND Cost() == '$1\\'",
    f"{AGE}%7 < 3",
    f"{AGE}%1 < 0",
    f"{AGE}%0 > 5",
    f"{AGE}%100 > 20 OR {AGE}%10 <= 20",
    f"{AGE}%100 > 5 OR {AGE}%100 > 05",
    f"{AGE}%100 == 20 OR {AGE} % 100 > 20 OR {AGE}%100 > 40",
    f"{AGE}%9223372036854775807 <= 9223372036854775807",
    f"{AGE}%100 > 9223372036854775808",
    f"{AGE}%99999999999999999999 > 1",
    f"{AGE.replace('.', '_')}%100 > 7",
    f"{AGE.replace('.', chr(10))}%100 > 7",
    f"{AGE}%100 > ٣",
]
ZIPS = [f"{number:05d}" for number in range(501, 513)]
GEO_CODES = [*ZIPS, "AB", "CD", "ab", "ÑU", "٠١٢٣٤"]
ADDRESS_FORMATS = [
    "Town, {}, {}",
    "Town, {}, {}-1234",
    "Unit 4, CDALE, {} {}",
    "T {} {}",
    "T,{},{}",
]
INVALID_GEO_LISTS = [
    None,
    "",
    " ",
    "00501,",
    "1234,ABC",
    "00501-6789",
    "A1",
    "AB CD",
    "50%s",
    "AB;CD,x",
]
INVALID_DATEKEYS = [
    None,
    0,
    -20240201,
    240215,
    20240230,
    20241301,
    20240100,
    20231131,
    2147483647,
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[Row]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    campaign_names = CAMPAIGNS + UNMATCHED_CAMPAIGN_NAMES
    return {
        "campaign_hits": _add_duplicates(rng, _generate_hits(rng)),
        "monitor_output": _add_duplicates(rng, _forecasts(rng))
        + [*map(forecast, PAUSED_CAMPAIGNS)],
        "monitor_history": _generate_snapshots(rng),
        "campaign_changes": _add_duplicates(rng, _generate_changes(rng))
        + _generate_pauses(random.Random(seed)) * 2,
        "campaign_labels": [
            {
                "campaign": rng.choice([*CAMPAIGNS, None]),
                "label_category": rng.choice(LABEL_CATEGORIES),
                "label_name": rng.choice(["Acme", "acme", "Büro", "", None]),
            }
            for _ in range(70)
        ],
        "geo_lists": _generate_geo_lists(rng),
        "audience": _add_duplicates(rng, _generate_members(rng)),
        "custom_targets": [
            {"campaign": name, "custom_target": rng.choice([0, -4, 3, 8, 16, 400])}
            for name in rng.sample(campaign_names, 12)
        ],
        "campaign_notes": [
            {
                "campaign": name,
                "note": rng.choice([None, "", 'a "note",\nover two lines ']),
            }
            for name in rng.sample(campaign_names, 15)
        ],
        "excluded_campaigns": [
            {"campaign": name} for name in ["Plain A", "Plain A", "gone", None]
        ],
        "maxed_out": [
            {"campaign": name} for name in ["Plain B", "Plain B", "Plain C", None]
        ],
        "category_groups": [
            {"group_code": code, "category": category}
            for code in ["cm", "CM", "bh", None]
            for category in ["Sleep", rng.choice(CATEGORIES), None]
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[Row]) -> list[Row]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 12
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp on a coarse grid, or one microsecond off it."""
    return datetime(2024, 2, 14) + timedelta(
        weeks=rng.randint(-15, 6),
        days=rng.choice([0, 0, -1, 1, 15]),
        hours=rng.choice([0, 8.5, 9, 9.5, 10, 15, 17, 23.5]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _generate_hits(rng: random.Random) -> list[Row]:
    rows = []
    # The second timestamp doesn't exist in time zones that start daylight saving time on that day.
    edge_case_timestamps = [
        datetime(1969, 12, 31, 23, 59),
        datetime(2024, 3, 10, 2, 30),
    ]
    for session_key in range(700):
        hit_ts = (
            _random_timestamp(rng)
            if session_key % 50
            else rng.choice(edge_case_timestamps)
        )
        member_id = rng.choice([1, None, 999, *rng.sample(range(60), 5)])
        offset = rng.randrange(0, len(CAMPAIGNS), 3)
        for campaign in rng.choices(
            [SKEWED_CAMPAIGN, *CAMPAIGNS[offset : offset + 3]], k=rng.randint(1, 4)
        ):
            hit_ts += timedelta(minutes=rng.choice([0, 0, 30, 31, 24 * 60]))
            row = {
                "campaign": campaign,
                "session_key": session_key,
                "datekey": date_to_datekey(hit_ts),
                "member_id": member_id,
                "stream_name": rng.choice(["intake", "Intake", "unknown", None]),
                "hit_ts": hit_ts,
                "loaded_ts": hit_ts
                + timedelta(hours=rng.choice([0, 0, -1, 24, 25, 500])),
            }
            corruptions = [
                {"campaign": rng.choice([None, *UNMATCHED_CAMPAIGN_NAMES])},
                {"session_key": rng.choice([None, -1, -1, -2, -3, -4])},
                {"session_key": -1},
                {"datekey": rng.choice(INVALID_DATEKEYS)},
                {"hit_ts": None},
                {"member_id": rng.randrange(60)},
            ]
            rows.append(row | rng.choice(corruptions + [{}] * 12))
    reloaded_rows = [
        row | {"loaded_ts": _random_timestamp(rng)} for row in rng.sample(rows, 80)
    ]
    # "Plain L" has no hits, and "Plain K" has only a burst just after the report date.
    burst_rows = [
        make_hit("Plain K", key, 20240216, loaded_ts=datetime(2024, 2, 16))
        for key in range(90)
    ]
    return [
        row
        for row in rows + reloaded_rows
        if row["campaign"] not in ("Plain K", "Plain L")
    ] + burst_rows


def _forecasts(rng: random.Random) -> list[Row]:
    flags = ["false", "false", "FALSE", "true", " false", None]
    return [
        {
            "campaign": rng.choice([*CAMPAIGNS, None]),
            "monitor_name": rng.choice(MONITORS),
            "rate_classification": rng.choice(["Under", "Over", None]),
            "delivery_target": rng.choice([None, 0, -1, 4, 8, 8, 32]),
            "delivered_engagements": rng.choice([None, 0, 5]),
            "projected_engagements": rng.choice([None, NAN, 0.0, 0.01, 8.24, 30.5]),
            "projected_over_under_budget": rng.choice(
                [
                    None,
                    NAN,
                    INFINITY,
                    0.0,
                    -0.00125,
                    0.00125,
                    0.5,
                    1.0,
                    1.03,
                    1.04,
                    1.2,
                    9000.0,
                ]
            ),
            "datediffs": rng.choice(RULES),
            "condition_category": rng.choice(CATEGORIES),
            "total_engagements": rng.choice([None, 0, 10, 30, 30, 800]),
            "avg_target_per_month": rng.choice([None, NAN, 2.5]),
            "notes": rng.choice([None, "", "remark"]),
            "subscription_program": rng.choice(
                [None, "", "  ", "\t", "0", "Yes", "1", " TRUE "]
            ),
            "stream_level_projection": rng.choice(flags),
            "rate_level_projection": rng.choice(flags),
        }
        for _ in range(170)
    ]


def _generate_snapshots(rng: random.Random) -> list[Row]:
    return [
        {
            "snapshot_id": snapshot_id,
            "snapshot_date": _random_timestamp(rng).date(),
            "campaign": rng.choice([SKEWED_CAMPAIGN] * 10 + [*CAMPAIGNS, None]),
            "monitor_name": rng.choice(MONITORS),
            "rate_classification": rng.choice(["Under", "Over", "unknown", None]),
            "delivery_target": rng.choice([None, 0, 2, 9, 40]),
            "delivered_engagements": rng.choice([None, 3]),
            "projected_engagements": rng.choice(
                [None, NAN, -INFINITY, 0.0, 7.25, 31.0]
            ),
        }
        for snapshot_id in range(500)
    ]


def _generate_changes(rng: random.Random) -> list[Row]:
    values_by_setting = {
        "datediffs": RULES + SIMPLE_RULES * 4,
        "custom_target": [
            None,
            "",
            "tbd",
            "1,200",
            "12\n",
            "007",
            "40",
            "9" * 18,
            "9" * 19,
        ],
        "assignment": ["assigned", "unassigned", None],
        "Datediffs": SIMPLE_RULES,
    }
    settings = rng.choices(list(values_by_setting), weights=[6, 3, 1, 1], k=350)
    return [
        {
            "change_id": change_id,
            "campaign": rng.choice(
                [SKEWED_CAMPAIGN] * 12 + CAMPAIGNS + UNMATCHED_CAMPAIGN_NAMES
            ),
            "changed_ts": _random_timestamp(rng).replace(
                hour=rng.choice([0, 9]), minute=0, second=0
            ),
            "setting": setting,
            "new_value": rng.choice(values_by_setting[setting]),
        }
        for change_id, setting in enumerate(settings, start=-5)
    ]


def _generate_pauses(rng: random.Random) -> list[Row]:
    return [
        {
            "change_id": change_id,
            "campaign": rng.choice(PAUSED_CAMPAIGNS),
            "changed_ts": datetime(2024, 3, 1) - timedelta(days=rng.randrange(5)),
            "setting": "datediffs",
            "new_value": rng.choice(
                [rng.choice(RULES), f"{AGE}%100 > 99", f"{AGE}%100 > 999"]
            ),
        }
        for change_id in range(345, 390)
    ]


def _generate_geo_lists(rng: random.Random) -> list[Row]:
    overlapping_lists = [GEO_CODES[start : start + 9] for start in range(8)]
    random_lists = [rng.choices(GEO_CODES, k=rng.randint(1, 6)) for _ in range(40)]
    duplicate_lists = [rng.sample(ZIPS[:4], 4) for _ in range(8)] + [
        ZIPS[:5],
        ["99999"],
    ]
    separators = [",", ", ", " ,\t", ",\n", ",\u00a0", "\u2003,"]
    texts = [
        rng.choice(separators).join(codes)
        for codes in overlapping_lists + random_lists + duplicate_lists
    ]
    return [
        {
            "list_id": list_id,
            "raw": raw,
            "campaign": rng.choice([*CAMPAIGNS, "no hits", None]),
        }
        for list_id, raw in enumerate(
            rng.sample(texts + INVALID_GEO_LISTS, len(texts + INVALID_GEO_LISTS)), -3
        )
    ]


def _generate_members(rng: random.Random) -> list[Row]:
    def random_address() -> str | None:
        state = rng.choice(["AB", "CD", "ab", "EF", "ÑU"])
        zip_code = rng.choice([*ZIPS, GEO_CODES[-1]])
        return rng.choice(
            [
                None,
                "",
                *(template.format(state, zip_code) for template in ADDRESS_FORMATS),
            ]
        )

    birth_dates = [
        None,
        date(1900, 1, 1),
        date(2024, 2, 15),
        date(2024, 2, 16),
        date(2030, 1, 1),
    ]
    birth_dates += [
        date(1950, 1, 1) + timedelta(days=rng.randrange(20_000)) for _ in range(25)
    ]
    return [
        {
            "member_id": member_id,
            "city_state_zip": random_address(),
            "date_of_birth": rng.choice(birth_dates),
        }
        for member_id in [*range(55), *range(15), *[1] * 60]
    ]
