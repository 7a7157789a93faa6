"""Small test tables covering edge cases. All locations, devices, responses and malformed text are synthetic."""

import math
import random
from datetime import timedelta

from tests.support import at, day

CITIES = ["Alder", "alder", "Alder ", "Bïrch/é 😀", "", "Cedar=1;%41", "D" * 50]
NON_FINITE = [None, math.nan, math.inf, -math.inf]

TIMESTAMP_STRINGS = [
    "2024-03-02",
    " 2024-03-02T00:00:00 ",
    "2024-03-02 00:00:00.000+23:00",
    "2024-03-02T06:00:00.000001Z",
    "2024-03-02T23:59:59.999999-05:00",
    "2024-02-29T12:00:00",
    "2024-02-30T12:00:00",
    "2024-03-02T24:00:00",
    "2024-03-02T12:00:60",
    "2024-03-02T12:00",
    "2024-03-02T12:00:00.1234567",
    "2024-03-02T12:00:00+0100",
    "2024-03-02t12:00:00",
    "2024-03-02Z",
    "2024-3-2",
    "2024",
    "٢٠٢٤-٠٣-٠٢",
    "",
]
VALID_NUMBER_STRINGS = [
    "10",
    "50",
    "100",
    "0",
    "-0.0",
    " 21.5 ",
    "+.5",
    "25.",
    "2.5e+01",
    "3E1",
    "-4",
    "999.9",
]
INVALID_NUMBER_STRINGS = [
    "",
    " ",
    "nan",
    "inf",
    "1e999",
    "7d",
    "0x1A",
    "1_0",
    "1.2.3",
    ".",
    "-",
    "e5",
    "٣",
    "\t5",
]
RESPONSE_BODIES = [
    '{"main":{"temp":29.5,"humidity":40},"dt":1}',
    ' \n{"weather":[{"main":"Rain"}],"main":{"humidity":4e1,"temp":-0.25}}\r\n',
    '{"main":{"temp":null,"humidity":null}}',
    '{"main":{"temp":301.15,"humidity":12345678901234567890123}}',
    '{"m\\u0061in":{"temp":1,"humidity":2}}',
    '{"main":{"temp":"29.5","humidity":40}}',
    '{"main":{"temp":true,"humidity":40}}',
    '{"main":{"temp":[1],"humidity":{}}}',
    '{"main":{"Temp":29.5,"humidity":"wet"}}',
    '{"main":{}}',
    '{"main":[{"temp":1,"humidity":2}]}',
    '{"main":"{\\"temp\\":1,\\"humidity\\":2}"}',
    '{"main":null}',
    '{"Main":{"temp":1,"humidity":2}}',
    '{"inner":{"main":{"temp":1,"humidity":2}}}',
    '[{"main":{"temp":1,"humidity":2}}]',
    '{"main":{"temp":1,"humidity":2},"dt":',
    '{"main":{"temp":1,"humidity":2}}{"main":{"temp":1,"humidity":2}}',
    '{"main":{"temp":1,"humidity":2}},7',
    '{"main":{"temp":1,"humidity":2}}]',
    '{"main":{"temp":1,"humidity":2}} trailing',
    "{'main':{'temp':1,'humidity':2}}",
    "null",
    "<html>",
    "",
    None,
]


def _generate_log_lines(rng):
    for city in CITIES:
        for filename in ("a.csv", "b copy.csv", "c.CSV", "d.csv.bak"):
            lines = [
                "sensor_id;sensor_type;location;lat;lon;timestamp;value_type;value",
                "",
                ";;;;;;;",
            ]
            for _ in range(120):
                valid_ts = at(
                    rng.choice([1, 3, 4, 11, 12, 20]), rng.choice([0, 6, 12])
                ).isoformat()
                ts = rng.choice(TIMESTAMP_STRINGS) if rng.random() < 0.3 else valid_ts
                metric = rng.choice(
                    ["temperature"] * 4 + ["humidity", "P2", "P2 ", "p1", "", "pm10"]
                )
                value = rng.choice(
                    INVALID_NUMBER_STRINGS
                    if rng.random() < 0.2
                    else VALID_NUMBER_STRINGS
                )
                sensor_id = rng.choice(["1", "2", "", " 1", "#3", '"4', "\0"])
                fields = [sensor_id, "x", "x", "0", "0", ts, metric, value, "extra"]
                lines.append(
                    ";".join(fields[: rng.choice([5, 6, 7, 8, 8, 8, 8, 8, 9])])
                )
            yield from (
                (city, filename, line_no, line)
                for line_no, line in enumerate(lines, start=1)
            )
        for filename in ("e.csv", "e again.csv"):
            yield from (
                (city, filename, line_no, line)
                for line_no, line in enumerate(lines[len(filename) : 40], start=1)
            )
        yield city, "cut.csv", 1, "1;x;x;0;0;2024-03-05;temperature"
    for line_no, hour in enumerate([0, 0, 0.5, 23.99, 24, 25, 25, 48, 49, 50], start=1):
        yield "Stuck", "a.csv", line_no, f"9;x;x;0;0;{at(192, hour).isoformat()};P1;{'7.0' if hour < 50 else '7.5'}"


def _generate_gap_files(rng):
    texts = [
        "",
        "\n \n",
        "datetime,temp,humidity",
        "Datetime,temp,humidity\n2025-01-01,1,2",
        "datetime, temp,humidity\n2025-01-01,1,2",
        '\N{BOM}"humidity",note,"datetime",temp\r\n\r\n"40","a, ""b"",",2025-01-02," 28.3 "\r\n,,2025-01-03\r\n',
        "\ndatetime,temp,humidity\n2025-01-04, ,\n",
        "datetime,temp,humidity\n2025-01-05,1,2\n,,",
        'datetime,temp,humidity\n2025-01-05,"12,5",2\n2025-02-30,1,2',
        "datetime,temp,humidity\n2025-01-05,1,nan\n2025-01-05,1,2",
        "datetime,temp,humidity\n2025-01-05,1,2\n2025-01-05T00:00:00+02:00,3,4",
        "datetime,temp,humidity\n2024-03-01,1,2\n2025-01-06,1,2",
    ]
    files = [(city, text) for city in CITIES[:2] for text in texts]
    for _ in range(60):
        start_day = rng.randrange(400, 420)
        records = [
            f"{day(n)},{rng.uniform(-5, 99):.1f},50"
            for n in range(start_day, start_day + rng.randint(1, 3))
        ]
        files.append(
            (rng.choice(CITIES[2:5]), "\n".join(["datetime,temp,humidity", *records]))
        )
    return [
        (3 * i, city, "gap.csv", at(500 - i), text)
        for i, (city, text) in enumerate(files)
    ]


def _generate_responses(rng):
    for response_id in rng.sample(range(1000), 300):
        received_at = at(
            rng.choice([-9, 1, 2, 30, 31, 192, 200]), rng.choice([0, 0.5, 12])
        )
        landed_at = received_at + timedelta(
            seconds=rng.choice([0, -1.5, 0.000001, 86400 * 60 + 0.25])
        )
        body = rng.choice(
            RESPONSE_BODIES if rng.random() < 0.6 else RESPONSE_BODIES[:4]
        )
        row = (
            response_id,
            rng.choice(CITIES),
            received_at,
            landed_at,
            rng.choice([200] * 7 + [399, 400, None]),
            body,
        )
        yield from [row] * rng.choice([1, 1, 3])


def _generate_readings(rng):
    for city, n_days in zip(CITIES, [400, 200, 54, 50, 49, 120, 1]):
        drift = 0.0
        for n in range(1, n_days + 1):
            drift = 0.7 * drift + rng.gauss(0, 0.8)
            if 1 < n < n_days and (rng.random() < 0.03 or 28 <= n <= 33):
                continue
            for hour in (0, 0.5, 12)[: rng.randint(1, 3)]:
                values = [
                    25 + 4 * math.sin(n / 58) + drift + hour / 12,
                    rng.gauss(60, 20),
                    rng.gauss(20, 9),
                    None,
                ]
                if 1 < n < n_days and rng.random() < 0.1:
                    values[rng.randrange(4)] = rng.choice(NON_FINITE)
                yield at(n, hour), city, *values, rng.choice(
                    ["api", "csv_history", "visual_crossing"]
                )
    for n in range(1, 71):
        yield at(n), "Constant", 21.3, 100.0, 0.0, None, "csv_history"
        yield at(n), "Ramp", 11 + n / 2, None, None, -1.0, "api"
        yield at(n), "Dry", None, 40.0 + (n % 7) + rng.random(), None, None, "api"
    yield at(500), "Late", 90.0, None, None, None, "api"


def _generate_runs(rng, city, version, order, seasonal_order):
    for _ in range(rng.randint(0, 3)):
        order_strings = [str(tuple(order))] * 4 + [
            " ( 1,1 , 0 ) ",
            "(1, 1)",
            "(1, -1, 0)",
            "(1, 1, 0,)",
            "auto",
        ]
        params = {
            "quality_check": rng.choice(["PASSED"] * 4 + ["FAILED", "passed"]),
            "winner": rng.choice(["New (New Params)", "New (Default)"]),
            "best_order": rng.choice(order_strings),
            "best_seasonal_order": str(tuple(seasonal_order)).replace(
                " ", rng.choice(["", " "])
            ),
        }
        logged_params = [pair for pair in params.items() if rng.random() < 0.9]
        metrics = [("val_mae", rng.choice([0.5, 1.5, *NON_FINITE]))]
        experiment = rng.choice(["validation"] * 5 + ["Validation"])
        start = at(version, rng.choice([-1, 0, 0, 1]))
        yield f"{rng.getrandbits(128):032x}", city, experiment, "run", start, "KILLED", logged_params, metrics


def _generate_registry(rng):
    versions, promotions, runs = [], [], []
    for city in [*CITIES, "Constant", "Ramp", "Unmeasured"]:
        for version in range(1, 5):
            p, d, q, sp, sd, sq = (
                rng.randint(0, max_order) * (version > 1)
                for max_order in (3, 2, 3, 2, 1, 2)
            )
            orders = [p, d, q], [sp, sd, sq, 7]
            coef = [rng.uniform(-0.3, 0.3) for _ in range(p + q + sp + sq)]
            values = [rng.gauss(25, 1) for _ in range(max(1, p + d + 7 * (sp + sd)))]
            errors = [rng.gauss(0, 1) for _ in range(q + 7 * sq)]
            state = (
                rng.choice([0.0, 0.5, 2.0]),
                day(rng.choice([-3, 20, 27, 30, 45, 450])),
                values,
                errors,
            )
            versions.append(
                (
                    city,
                    version,
                    f"{rng.getrandbits(128):032x}",
                    at(version),
                    *orders,
                    coef,
                    *state,
                )
            )
            runs.extend(_generate_runs(rng, city, version, *orders))
        for _ in range(rng.randint(0 if city == "" else 2, 6)):
            promotions.append(
                [
                    city,
                    rng.choice([1, 2, 2, 3, 3, 4, 4, 9]),
                    at(rng.randint(1, 40), rng.choice([0, 6])),
                ]
            )
    ids = rng.sample(range(1, 300_000), len(promotions))
    return versions, [(i, *promotion) for i, promotion in zip(ids, promotions)], runs


def _generate_forecasts(rng):
    ids = iter(rng.sample(range(1, 10_000), 3000))
    for city in [*CITIES[:4], "Unmeasured"]:
        for _ in range(80):
            origin = rng.randint(0, 45)
            created_at = at(origin + rng.choice([0, 0, 5]), rng.choice([0, 6]))
            for horizon in range(1, 4):
                predicted = (
                    rng.choice(NON_FINITE) if rng.random() < 0.1 else rng.gauss(27, 2.5)
                )
                yield next(ids), city, day(
                    origin + horizon
                ), predicted, "any label", created_at


def _generate_backtest_points(rng):
    for trial in range(40):
        city = rng.choice(CITIES)
        for candidate in rng.choice([["Current", "New"]] * 4 + [["Current"], ["New"]]):
            error = rng.choice([1.0, 1.03125, 1.0625, 2.0, 2.0078125])
            orders = f"({len(candidate)}, 1, 0)", "(0, 0, 0, 7)"
            for n in range(rng.randint(1, 6)):
                predicted = (
                    rng.choice(NON_FINITE)
                    if rng.random() < 0.05
                    else 20.0 + rng.choice([-error, error])
                )
                yield from [
                    (trial, city, candidate, *orders, day(n), 20.0, predicted)
                ] * rng.randint(1, 2)


def _generate_events(rng):
    for value in [*NON_FINITE * 5, *(rng.random() for _ in range(150))]:
        ts = rng.choice([None, at(rng.randint(1, 40), 23.5)])
        yield from [
            (1, ts, rng.choice([None, 1, 2]), rng.choice([None, "", "a"]), value)
        ] * rng.randint(1, 2)


def _generate_exports(rng, existing_rows):
    """Generate a long chain of overlapping exports across two cities, then small exports with many key collisions."""
    batches = [
        (False, [(at(900 + n + step), f"Chain{(n + step) % 2}") for step in (0, 1)])
        for n in range(41)
    ]
    keys = [*(row[:2] for row in existing_rows[:5]), (None, "New"), (at(1), None)]
    keys += [(at(n), city) for n in range(40) for city in ("New", "new", "New ")]
    batches += [
        (rng.random() < 0.3, rng.choices(keys, k=rng.randint(1, 8))) for _ in range(60)
    ]
    for export_id, (is_replay, batch) in enumerate(batches):
        for row_no, key in enumerate(batch, start=1):
            yield export_id, row_no, is_replay, *key, rng.choice(
                [*NON_FINITE, 20.0, 999.0]
            ), row_no, None, None, "api"


def build_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    versions, promotions, runs = _generate_registry(rng)
    tables = {
        "sensor_log_lines": list(_generate_log_lines(rng)),
        "gap_fill_files": _generate_gap_files(rng),
        "api_responses": list(_generate_responses(rng)),
        "sensor_data": list(_generate_readings(rng)),
        "daily_forecasts": list(_generate_forecasts(rng)),
        "tracking_runs": runs,
        "model_versions": versions,
        "model_promotions": promotions,
        "backtest_points": list(_generate_backtest_points(rng)),
        "events": list(_generate_events(rng)),
    }
    return {
        **tables,
        "reading_exports": list(_generate_exports(rng, tables["sensor_data"])),
    }
