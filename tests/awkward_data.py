"""Generate small synthetic datasets covering the edge cases that the schemas allow.

Values are sampled from small pools, so ties, nulls, duplicates, cycles and boundary cases are
common.
"""

import json
import random

from millrace.sources.datasets import MEASURES
from tests.support import make_timestamp_ntz, day, instant, write_dataset

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "NULL",
    "é",
    "e\u0301",
    'say "hi", twice',
    "two\r\nlines",
    "\\",
]
TASK_IDS = ["push_task", "b", "c", "d", "e", "f", "é", "B"]
HTTP_STATUSES = [200, 200, 200, 200, 200, 399, 199, 400, None]


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_order_docs(rng):
    keys = ['"1"', '"2"', '"\\u0031"', '" 1"', '""', '"a\\"b"', '"x:y,z}"', '"注"']
    amounts = [
        "1",
        "-0.004",
        "2.675",
        "0.125",
        "1.005",
        "-7.5",
        "3e2",
        "0",
        "-0.0",
        "12345678.9",
    ]
    bad_amounts = ["null", '"5"', "true", "[1]", '{"n": 1}', "1e15", "NaN", "01", "1."]

    def make_payload():
        pools = [
            bad_amounts if rng.random() < 0.1 else amounts
            for _ in range(rng.randrange(5))
        ]
        members = [f"{rng.choice(keys)} :\t{rng.choice(pool)}" for pool in pools]
        text = "{" + ",\n".join(members) + "}"
        return rng.choice(
            [text] * 12 + [None, "", text + "}", f"[{text}]", text[:-1], f" {text} "]
        )

    times = [
        None,
        instant(0),
        instant(24, microseconds=-1),
        instant(24),
        instant(96),
        instant(300),
    ]
    arrival_times = [instant(hours) for hours in (1, 24, 48, 96, 264, 500)]
    accounts = [None, *range(-1, 14)]
    rows = [
        (
            i,
            rng.choice(accounts),
            rng.choice(times),
            rng.choice(arrival_times),
            make_payload(),
        )
        for i in range(400)
    ]
    return _add_duplicates(rng, rows)


def _generate_employee_record(rng, key):
    null_or_empty = EDGE_CASE_STRINGS[:2]
    return (
        key,
        rng.choice(EDGE_CASE_STRINGS),
        rng.choice(null_or_empty),
        rng.choice(null_or_empty),
        rng.choice([None, -1]),
    )


def _generate_employee_batch(rng):
    keys = rng.sample(range(-2, 30), rng.randrange(6))
    records = [_generate_employee_record(rng, key) for key in keys]
    if records and rng.random() < 0.5:
        records.append(
            rng.choice(
                [
                    records[0],
                    _generate_employee_record(rng, keys[0]),
                    _generate_employee_record(rng, None),
                ]
            )
        )
    return records


def _generate_employee_files(rng):
    def format_field(value):
        if isinstance(value, int):
            valid_fields = [f"{value}", f" {value:+} ", f'"{value}"']
            return rng.choice(
                valid_fields * 30 + ["1.0", '""', "9" * 19, "\t1", "1,2", '"1']
            )
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    def make_body():
        line_sep = rng.choice(["\n", "\r\n"])
        lines = [rng.choice(["a,b,c,d,e", "", '\ufeff"x\ny"'])]
        lines += [
            ",".join(map(format_field, record))
            for record in _generate_employee_batch(rng)
        ]
        text = line_sep.join(lines)
        return rng.choice(
            [text, text + line_sep] * 8 + [text + line_sep + line_sep, None, ""]
        )

    return [
        (
            i - 5,
            f"https://files.example/{i % 9}/../é",
            day(1),
            instant(rng.randrange(4)),
        )
        + (rng.choice(HTTP_STATUSES), make_body())
        for i in range(120)
    ]


def _generate_aq_locations(rng):
    coords = [
        (0.0, 180.0),
        (0.0, -180.0),
        (0.3, 179.8),
        (90.0, 0.0),
        (89.8, 120.0),
        (10.0, 10.0),
    ]
    coords += [(10.0, 10.0), (10.44, 10.0), (10.46, 10.0), (91.0, 0.0), (None, 1.0)]
    return [
        (
            location_id,
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(EDGE_CASE_STRINGS[:4]),
            *lat_lon,
        )
        for location_id, lat_lon in enumerate(coords)
    ]


def _generate_aq_snapshots(rng):
    def make_reading(location_id):
        pool = [None, -1.0, 0.0, 50.0, 100.0] + [100.5, 150.0, 151.0] * (
            1 + location_id
        )
        values = [rng.choice(pool) for _ in MEASURES]
        values[2] = 0.1
        return values

    rows = [
        (
            location_id,
            day(day_no),
            make_timestamp_ntz(24 * (day_no - 1) + hour, minutes=minutes),
            *make_reading(location_id),
        )
        for location_id in range(1, 13)
        for day_no in rng.sample(range(1, 15), 2 + location_id // 2)
        for hour in range(60)
        for minutes in (0, 30)
        if rng.random() < (0.03 if minutes else 0.93)
    ]
    return _add_duplicates(rng, rows)


def _generate_aq_responses(rng):
    def make_body():
        count = rng.randrange(4)
        times = ["2026-04-05T02:30", "2026-04-05T03:00:15"] * 12 + [
            "2026-02-30T00:00",
            None,
            5,
        ]
        hourly = {"time": rng.choices(times, k=count), "other": rng.choice([1, [], {}])}
        for measure in rng.sample(MEASURES, 3):
            values = rng.choices(
                [1, -2.5, None, 1e300] * 12 + ["1", True, [1]], k=count
            )
            hourly[measure] = rng.choice([values] * 25 + [None, 3, values + [1]])
        text = json.dumps({"hourly": rng.choice([hourly] * 20 + [None, {}, [], ""])})
        return rng.choice(
            [text] * 20 + [None, text[:-1], text + " x", text.replace("e+300", "e999")]
        )

    return [
        (i, rng.randrange(14), day(rng.randrange(13, 17)), instant(rng.randrange(3)))
        + (rng.choice(HTTP_STATUSES), make_body())
        for i in range(250)
    ]


def _generate_dags(rng):
    schedules = ["@daily", "0 0 * * *", "P1D", "@weekly", "@weekly", "@Daily", None]
    start_dates = [None, day(-20), day(5), day(19), day(20), day(21), day(27), day(40)]
    return [
        (f"w{dag_no}", "w.py", rng.choice(schedules), rng.choice(start_dates))
        + (rng.choice([True, False, None]), rng.choice([None, 0, 60, 2**31 - 1]), None)
        for dag_no in range(1, 30)
    ]


def _generate_dag_tasks(rng):
    def sample_upstream_ids(index):
        pool = TASK_IDS[:index] * 6 + TASK_IDS[index : index + 2] + [None, "unknown"]
        return rng.choice(
            [None, *[rng.choices(pool, k=count) for count in (0, 1, 1, 2, 3)]]
        )

    return [
        (
            f"w{dag_no}",
            task_id,
            rng.choice(["python", "branch"]),
            rng.choice([None, 0, 2]),
        )
        + (rng.choice([None, 0, 600]), sample_upstream_ids(index))
        for dag_no in range(1, 30)
        for index, task_id in enumerate(TASK_IDS[:-1])
    ]


def _generate_attempts(rng):
    run_ids = [
        f"scheduled__{day(day_no)}T00:00:00+00:00"
        for day_no in (1, 5, 12, 19, 20, 25, 26, 30)
    ]
    run_ids += [
        "manual__2026-12-28T23:59:59.5+00:00",
        "manual__2026-02-30T00:00:00+00:00",
        "odd",
    ]
    run_ids += [f"manual__2026-04-02T00:00:0{second}+00:00" for second in range(8)]
    return [
        (f"w{dag_no}", run_id, task_id, attempt)
        for dag_no in range(14)
        for run_id in rng.sample(run_ids, 16)
        for task_id in rng.sample(TASK_IDS, 6)
        for attempt in rng.choice([[1], [1], [1, 2], [2], [1, 3]])
    ]


def _generate_task_logs(rng, attempts):
    frames = [
        None,
        [],
        [None],
        [{"filename": "a.py", "lineno": 1, "name": "f"}, {"name": ""}],
    ]

    def make_error_detail():
        error = {
            "exc_type": rng.choice(EDGE_CASE_STRINGS[:4]),
            "exc_value": rng.choice(EDGE_CASE_STRINGS[:3]),
        }
        error["frames"] = rng.choice(frames)
        return rng.choice([None, [], [None], [error], [error, error]])

    rows = []
    for attempt in attempts:
        start_hour = rng.choice([0, 95, 96, 24 * 18, 24 * 19, 24 * 23 - 1, 24 * 25 - 1])
        for record_no in rng.sample(
            [1, 2, 63, 64, 65, 128, 2**31 - 1], rng.randint(1, 3)
        ):
            ts = instant(start_hour, minutes=rng.choice([0, 0, 10, 20, 30, 60, 190]))
            ts = ts.replace(microsecond=rng.choice([0, 0, 1]))
            level = rng.choice(["info"] * 8 + ["warning", "error", "critical", "ERROR"])
            message = rng.choice(
                [
                    "",
                    "row 12",
                    "row 7",
                    "row ٣",
                    "#",
                    f"rare {chr(rng.randrange(65, 500))}",
                ]
            )
            signal = rng.choice([None, None, "", "SIGKILL"])
            shipped_at = instant(start_hour + rng.choice([4, 4, 30, 80]))
            rows.append(
                (
                    *attempt,
                    record_no,
                    ts,
                    level,
                    message,
                    "x",
                    None,
                    None,
                    None,
                    signal,
                    None,
                    make_error_detail(),
                    shipped_at,
                )
            )
    return _add_duplicates(rng, rows)


def _generate_passed_values(rng, attempts):
    payloads = [
        None,
        "",
        '"c"',
        '"\\u00e9"',
        '["b", 1, null, ["d"], "e"]',
        '["b"] x',
        "'b'",
        "{}",
        "null",
    ]
    payloads += [
        '{"row_count": 9223372036854775807, "total_order_value": 1e2, "output_path": "\\n"}'
    ]
    payloads += [
        '{"row_count": 9223372036854775808}',
        '{"row_count": 1e0, "output_path": ""}',
    ]
    payloads += [
        '{"row_count": 1, "row_count": "2"}',
        '{"row_count": "1", "row\\u005fcount": -2}',
    ]
    rows = [
        (*attempt, key, rng.choice(payloads), instant())
        for attempt in attempts
        for key in ("return_value", "message")
        if rng.random() < 0.6
    ]
    return _add_duplicates(rng, rows)


def _generate_log_files(rng):
    def make_log_line():
        record = {
            "timestamp": rng.choice(
                ["2026-05-01T00:00:00Z", "2026-05-01T00:00:01.25Z"] * 5
                + ["2026-05-01T00:00:00", "2026-05-32T00:00:00Z", 5, None]
            ),
            "level": rng.choice(["info", "warning", "error", "critical", None]),
            "event": rng.choice(EDGE_CASE_STRINGS),
            "lineno": rng.choice([1, "one", {}]),
            "error_detail": rng.choice(
                [
                    None,
                    [],
                    {},
                    [{"exc_type": None}, {"exc_type": "B"}],
                    [{"exc_type": "A", "frames": 1}],
                ]
            ),
        }
        text = json.dumps(record)
        return rng.choice(
            [text] * 8 + ["", " ", "plain", text[:-1], text + text, f"[{text}]"]
        )

    paths = [
        f"dag_processor/2026-05-0{day_no}/main/{filename}.log"
        for day_no in (1, 2)
        for filename in ("a.py", "b c.py")
    ]
    paths += [
        f"dag_id=w%20/run_id=manual__2026-05-01T00:00:00+00:00/task_id=t/{suffix}"
        for suffix in (
            "attempt=1.log",
            "map_index=007/attempt=2.log",
            "attempt=1234567890.log",
            "attempt=1.log.tmp",
        )
    ]
    return [
        (
            path,
            instant(),
            rng.choice(["\n", "\r\n"]).join(make_log_line() for _ in range(40)),
        )
        for path in paths
    ]


def write_edge_case_datasets(output_dir, seed=7):
    rng = random.Random(seed)
    attempts = _generate_attempts(rng)
    staging_rows = [
        (feed_id, day(day_no), *record)
        for feed_id in (-(2**62), 0, 1, 2**62)
        for day_no in range(1, 15)
        for record in _generate_employee_batch(rng)
    ]
    datasets = {
        "order_docs": _generate_order_docs(rng),
        "employees": [
            (*_generate_employee_record(rng, key), rng.choice([None, key]))
            for key in range(0, 40, 2)
        ],
        "employee_files": _generate_employee_files(rng),
        "employee_staging": staging_rows,
        "aq_locations": _generate_aq_locations(rng),
        "aq_responses": _generate_aq_responses(rng),
        "aq_snapshots": _generate_aq_snapshots(rng),
        "dags": _generate_dags(rng),
        "dag_tasks": _generate_dag_tasks(rng),
        "task_logs": _generate_task_logs(rng, attempts),
        "passed_values": _generate_passed_values(rng, attempts),
        "log_files": _generate_log_files(rng),
    }
    for name, rows in datasets.items():
        write_dataset(output_dir, name, rows)
