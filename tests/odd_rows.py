"""A small edge-case dataset with ties, duplicates, nulls, extreme numbers and malformed text.

Values are sampled from short lists so that many reports tie and many filters match.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from functools import cache

from tarmac.config import RunConfig
from tarmac.schemas import REPORT_COLUMNS

# The last two sort differently by code point than by UTF-16 code unit.
AIRPORTS = ["AAA", "BBB", "CCC", "DDD", "EEE", "É\tE", "Ｚ", "𝐀"]
STATUSES = ["ON_TIME"] * 5 + ["DELAYED"] * 3 + ["CANCELLED", "DIVERTED", "", None]
BLANKS = [None, "", "  "]
# The malformed values below are synthetic test data.
EDGE_CASE_STRINGS = [
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\t",
    "\u00a0AAA",
    "#x",
    "\\",
    "null",
    '"',
    "\\N",
]
EDGE_CASE_NUMBERS = "12.7 -12.7 +005 -0.5 7. .5 1e1 12,5 n/a １２ 2147483647 2147483648 -2147483648".split()
EDGE_CASE_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    " 2025-03-01 10:00:00",
    "2025-03-01 10:00:00\n",
    "2025-03-01T10:00:00",
    "2025-03-01 10:00:00.5",
    "2025-3-1 10:00:00",
    "2025-03-09 02:30:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
DIRTY_VALUES_BY_COLUMN = {
    "flight_id": [*BLANKS, " F1 ", "f1", *EDGE_CASE_STRINGS],
    "origin": [*BLANKS, " aaa", "é\te", *EDGE_CASE_STRINGS],
    "dest": [*BLANKS, "bbb ", *EDGE_CASE_STRINGS],
    "scheduled_dep": [*BLANKS, *EDGE_CASE_TIMESTAMPS],
    "actual_dep": [*BLANKS, *EDGE_CASE_TIMESTAMPS],
    "delay_min": [*BLANKS, " 7 ", "\t7", "7\n", *EDGE_CASE_NUMBERS],
    "status": [*BLANKS, " cancelled ", "CANCELED"],
    "pax_count": [*BLANKS, *EDGE_CASE_NUMBERS],
}
FIRST_DAY = datetime(2025, 2, 10)


@cache
def odd_tables(seed=7):
    """Return the edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    feed_times = [datetime(2025, 5, 2) + timedelta(days=5 * step) for step in range(18)]
    update_times = [
        datetime(2025, 3, 31) + timedelta(hours=12 * step) for step in range(18)
    ]
    return {
        "flight_feed": generate_edge_case_reports(
            rng, 2500, 1200, delivered_at=feed_times
        ),
        "flight_history": _generate_flight_history(rng),
        "flight_updates": generate_edge_case_reports(
            rng, 700, 300, bronze_loaded_at=update_times
        ),
        "flight_files": _generate_source_files(rng),
        "quality_history": _generate_quality_log(rng),
        "run_configs": _generate_configs(),
        "report_filters": _generate_filters(rng),
    }


def generate_edge_case_reports(rng, n_reports, n_flights, **column_choices):
    """Generate raw reports for about ``n_flights`` flights, with a third on a single hot key."""
    reports = []
    for _ in range(n_reports):
        scheduled = _generate_scheduled_time(rng)
        row = {
            "flight_id": f"F{1 if rng.random() < 1 / 3 else rng.randrange(n_flights) * 11}",
            "origin": rng.choice(AIRPORTS[:2]),
            "dest": rng.choice(AIRPORTS[:4]),
            "scheduled_dep": str(scheduled),
            "actual_dep": str(FIRST_DAY + timedelta(days=rng.choice([0, 30, 60]))),
            "delay_min": str(_generate_delay(rng)),
            "status": rng.choice(STATUSES),
            "pax_count": rng.choice(["90", "100"]),
        }
        row |= {
            name: rng.choice(DIRTY_VALUES_BY_COLUMN[name])
            for name in row
            if rng.random() < 0.07
        }
        row |= {name: rng.choice(options) for name, options in column_choices.items()}
        row["source_file"] = rng.choice(["a.csv", "b, c.csv"])
        reports += [row] * rng.choice([1] * 9 + [2])
    return reports


def _generate_scheduled_time(rng):
    minutes = rng.choice([0, 60, 121, 150, 600, 1439])
    return FIRST_DAY + timedelta(days=rng.randrange(50), minutes=minutes)


def _generate_delay(rng):
    return rng.choice([-300, 700] if rng.random() < 0.02 else [-1, 0, 15, 16, 60, 61])


def _generate_flight_history(rng):
    flights = []
    for i in range(3000):
        origin, dest = rng.choices(AIRPORTS, [12, 6, 3, 3, 2, 1, 1, 1], k=2)
        scheduled = _generate_scheduled_time(rng)
        delay = 900 if scheduled.date() == date(2025, 3, 3) else _generate_delay(rng)
        loaded_at = scheduled + timedelta(
            hours=rng.choice([-70, 1, 2, 48, 48.001, 300])
        )
        row = {
            "flight_id": f"F{i}",
            "origin": origin,
            "dest": dest,
            "scheduled_dep_ts": scheduled,
            "actual_dep_ts": scheduled
            + timedelta(minutes=delay + rng.choice([0, 0, 0.5, 1])),
            "delay_min": 7 if dest == "EEE" else delay,
            "status": rng.choice(STATUSES),
            "pax_count": (
                None if origin == "EEE" else rng.choice([None, -1, 0, 90, 100, 100])
            ),
            "source_file": "h.csv",
            "bronze_loaded_at": loaded_at,
            "silver_loaded_at": loaded_at + timedelta(microseconds=i),
        }
        row |= {
            name: None for name in row if name.endswith("_ts") and rng.random() < 0.02
        }
        if scheduled.date() != date(2025, 2, 20):
            flights.append(row)
    extreme_values = {
        "origin": "DDD",
        "dest": "AAA",
        "delay_min": 2**31 - 1,
        "pax_count": 2**31 - 1,
    }
    edge_cases = [
        extreme_values,
        extreme_values,
        extreme_values | {"dest": "BBB", "delay_min": -(2**31)},
        {"origin": ""},
        {"flight_id": ""},
        {"origin": "aaa", "status": "CANCELLED"},
        {"origin": "ISLE", "dest": "END"},
    ]
    base_row = flights[0] | {"scheduled_dep_ts": FIRST_DAY, "status": "DELAYED"}
    return flights + [
        base_row | {"flight_id": f"X{n}"} | overrides
        for n, overrides in enumerate(edge_cases)
    ]


def _generate_source_files(rng):
    contents = [
        None,
        "",
        "\n \n",
        "\ufeff",
        ";".join(REPORT_COLUMNS),
        ",".join(REPORT_COLUMNS),
    ]
    for _ in range(30):
        columns = rng.sample([*REPORT_COLUMNS, "remarks"], rng.choice([9, 9, 9, 9, 7]))
        name_variants = ([name, f'"{name}"', name.upper()] for name in columns)
        header = [rng.choices(options, [60, 9, 1])[0] for options in name_variants]
        lines = [rng.choice(["", " "]), ",".join(header)][rng.randrange(2) :]
        weights = [40, 2, 2, 2, *[rng.randrange(2)] * 3]
        for _ in range(rng.randrange(8)):
            n_fields = rng.choice([9] * 12 + [0, 1, 4, 11])
            fields = rng.choices(
                ["x", " y ", '"a,b"', "é\t", "", '""', " "], weights, k=n_fields
            )
            lines.append(",".join(fields))
        line_ending = rng.choice(["\n", "\r\n"])
        bom = rng.choice(["", "\ufeff"])
        trailing_newline = rng.choice(["", line_ending])
        contents.append(bom + line_ending.join(lines) + trailing_newline)
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(["a.csv", "b.csv"]),
            "delivered_at": datetime(2025, 8, rng.randint(1, 7)),
            "content": content,
        }
        for file_id, content in enumerate(contents * 3)
    ]


def _generate_quality_log(rng):
    check_names = [
        "origin_null_rate",
        "Bronze Gold row count",
        "Silver FRESHNESS",
        "SilBronze ver x",
        "",
    ]
    records = []
    for _ in range(900):
        day = datetime(2025, 3, rng.choice([1, 2, 8, 9, 20]))
        record = {
            "run_id": rng.choice(["a", "b", "Ｚ", "𝐀"]),
            "stage": rng.choice(["bronze", "silver", "Gold"]),
            "check_name": rng.choice(check_names),
            "check_value": rng.choice(
                [0.0, 0.0, 0.25, -3.0, 1e6, None, math.inf, math.nan]
            ),
            "threshold": rng.choice([0.01, None, -math.inf]),
            "passed": rng.random() < 0.5,
            "severity": rng.choice(["ERROR", "INFO", "error"]),
            "details": rng.choice([None, ""]),
            "checked_at": day + timedelta(minutes=rng.choice([0, 0, 1, 59, 60, 150])),
        }
        records += [record] * rng.choice([1, 1, 1, 2])
    return records


def _generate_configs():
    default_config = json.loads(RunConfig("flights.csv").to_json())

    def build_config_json(delay_minutes=15, **threshold_overrides):
        thresholds = default_config["quality_thresholds"] | threshold_overrides
        overrides = {
            "quality_thresholds": thresholds,
            "on_time_delay_threshold_minutes": delay_minutes,
        }
        return json.dumps(default_config | overrides)

    documents = [
        build_config_json(),
        build_config_json(
            "60", max_null_rate="0.5", min_silver_to_bronze_row_ratio=0.1
        ),
        build_config_json(
            0, max_null_rate=1, min_silver_to_bronze_row_ratio=0, z_score_threshold=0
        ),
        build_config_json(-1, max_null_rate=0.05),
        build_config_json(
            15.0,
            max_null_rate=0.11,
            min_silver_to_bronze_row_ratio=0,
            z_score_threshold=2,
        ),
        build_config_json(15.5),
        build_config_json("fifteen"),
        build_config_json(None),
        build_config_json(True),
        build_config_json(max_null_rate="NaN"),
        build_config_json().replace('"flights.csv"', "7"),
        build_config_json().replace("bronze", "Bronze"),
        build_config_json()[:-1],
        build_config_json() + " and more",
        f"[{build_config_json()}]",
        "",
        None,
    ]
    return [{"config_id": n, "document": text} for n, text in enumerate(documents)]


def _generate_filters(rng):
    routes = [
        None,
        "all",
        "all",
        "AAA → BBB",
        "AAA → AAA",
        "aaa → bbb",
        "",
        "ISLE → END",
    ]
    dates = [None, None, date(2025, 2, 20), date(2025, 3, 3)]
    return [
        {
            "filter_id": filter_id,
            "route": rng.choice(routes),
            "search_text": rng.choice(
                [None, "", "\t aaa\u00a0", "%", ".", "-03 ", "→ b", "É"]
            ),
            "origin": rng.choice([None, None, "AAA", "EEE", "all", ""]),
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
        }
        for filter_id in range(40)
    ]
