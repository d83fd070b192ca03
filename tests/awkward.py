"""Small input tables covering edge cases and malformed data. All data, including the corrupted text, is synthetic."""

import json
import random

from daycast.sources.index_text import HEADER
from tests.building import (
    NAN,
    make_timestamp,
    day,
    make_index_fields,
    index_line,
    make_index_row,
)

SECONDS_PER_DAY = 86_400


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    return {
        "sites": [
            (1, " padded ", 60.0, 15.0, 1, 80, 9.5),
            (2, None, 61.0, 16.0, 1, None, NAN),
            (3, "c", 62.0, 17.0, None, None, -4.0),
            (4, "d", 63.0, 18.0, 99, 0, 3.0),
            (9, "without rows", 64.0, 19.0, 2, -5, None),
        ],
        "index_files": _make_index_files(),
        "index_csv_files": _make_csv_files(),
        "weather_payloads": _make_weather_payloads(),
        "solar_archive": _make_solar_archive(rng),
        "solar_feed_files": _make_solar_feed_files(rng),
        "plasma_readings": _make_readings(
            rng, [(0.01, 4.5, 500.0, 600.0), (199.0, 200.0, 430.5, 2000.0), (1e5, 2e5)]
        ),
        "mag_readings": _make_readings(rng, [(-7.25, 0.0, 3.5), (5.0,)]),
        "geomagnetic_daily": _make_geomagnetic_days(rng),
        "weather_daily": [
            (
                site,
                day(n),
                *(
                    _random_value_or_missing(rng, 0.0, 40.0, 100.0, 101.0, -1.0)
                    for _ in range(3)
                ),
            )
            for site in (1, 2, 8)
            for n in range(-20, 75)
            if rng.random() < 0.8
        ],
        "solar_daily": [
            (
                probe,
                day(n),
                *(
                    _random_value_or_missing(rng, *values, missing=0.02)
                    for values in _SOLAR_CHOICES
                ),
            )
            for probe, days in ((1, range(-10, 70)), (2, range(5, 9)), (3, [4]))
            for n in days
            if n not in (20, 40, 41)
        ],
        "forecast_log": _make_forecast_log(rng),
    }


_SOLAR_CHOICES = (
    (150.0, 200.0, 433.3, 2000.0),
    (-100.5, -3.1, 0.0, 4.2),
    (0.005, 0.01, 6.6),
    (0.0, 1.7, 100.0),
)


def _random_value_or_missing(
    rng: random.Random, *values: float, missing: float = 0.15
) -> float | None:
    return rng.choice((None, NAN)) if rng.random() < missing else rng.choice(values)


def _make_geomagnetic_days(rng: random.Random) -> list[tuple]:
    def make_index_values() -> list[float | None]:
        kp = [
            _random_value_or_missing(rng, *[0.0, 0.333, 2.667, 9.0] * 9, -1.0, 9.333)
            for _ in range(8)
        ]
        return [
            *kp,
            *(_random_value_or_missing(rng, 0.0, 12.0, 400.0) for _ in range(8)),
            _random_value_or_missing(rng, -1.0, 3.0, 14.9, 15.0, 401.0),
        ]

    days_by_site = {
        1: range(-70, 71),
        2: [n for n in range(-5, 80) if n % 9 not in (0, 1)],
        3: [5],
        5: range(1, 6),
    }
    rows = [
        (site, day(n), *make_index_values())
        for site, days in days_by_site.items()
        for n in days
    ]
    rows += [make_index_row(4, n) for n in range(60, 68)] + [(4, day(68), *[None] * 17)]
    rng.shuffle(rows)
    return rows


def _make_index_files() -> list[tuple]:
    def make_text(days: object, **values: object) -> str:
        return "\n".join(index_line(n, **values) for n in days) + "\n"

    def make_line_with_date(date: str) -> str:
        return " ".join([date, *make_index_fields(1)[3:]])

    edge_case_lines = [
        "# a comment",
        "   \t ",
        f"\t {index_line(2, ap=20).replace(' ', ' \t ')}  # trailing comment",
        index_line(3, ap=5),
        index_line(3, ap=30),
        index_line(4, kp=-1),
        index_line(5, kp=12.5) + "#",
        index_line(6)[:-2],
        index_line(7) + " 1",
        *(
            index_line(8, kp=invalid_kp)
            for invalid_kp in ("n/a", "1e1", "+1", ".5", "5.", "NaN", "٣")
        ),
        *(
            make_line_with_date(date)
            for date in (
                "2025 02 29",
                "2024 2 029",
                "25 03 09",
                "2025 3.0 09",
                "2025 -3 09",
                "2025 13 01",
            )
        ),
        make_line_with_date("2025 99999999999 01"),
        index_line(9).replace(" ", "\N{NO-BREAK SPACE}", 1),
        index_line(10) + "\r" + index_line(11),
    ]
    return [
        (1, 1, make_timestamp(12), "archive", "\r\n".join(edge_case_lines)),
        (2, 1, make_timestamp(12), "archive", make_text([2, 11], ap=16)),
        (3, 1, make_timestamp(11), "archive", make_text([2, 3, 90], ap=99)),
        (
            4,
            6,
            make_timestamp(60),
            "archive",
            "\n".join(index_line(n, kp=n % 5, ap=9 * (n % 3)) for n in range(1, 68)),
        ),
        (5, 7, make_timestamp(60), "archive", None),
        (
            10,
            1,
            make_timestamp(74),
            "nowcast",
            make_text(range(64, 73), kp=3.0) + index_line(73, ap=-1),
        ),
        (
            11,
            1,
            make_timestamp(74),
            "nowcast",
            make_text([72, 66, 71, 70, 68, 67], kp=3.0)
            + make_text([69, 70], kp=-1)
            + make_text([71], ap=40),
        ),
        (12, 1, make_timestamp(70), "nowcast", make_text(range(60, 70), kp=5.0)),
        (13, 2, make_timestamp(80), "nowcast", make_text(range(70, 81))),
        (14, 2, make_timestamp(81), "nowcast", "<html>Service unavailable</html>"),
        (
            15,
            3,
            make_timestamp(80),
            "nowcast",
            make_text(range(1, 4)) + make_text(range(4, 11), ap=-1),
        ),
        (16, 4, make_timestamp(70), "nowcast", make_text(range(66, 70))),
        (17, 5, make_timestamp(70), "nowcast", None),
        (18, 6, make_timestamp(73), "nowcast", make_text(range(66, 73), kp=0.0)),
        (19, 6, make_timestamp(74), "nowcast", make_text(range(66, 73), kp="-0.0")),
        (20, 7, make_timestamp(12), "nowcast", "\n".join(edge_case_lines)),
        (21, 7, make_timestamp(99), "other", make_text([1])),
    ]


def _make_csv_files() -> list[tuple]:
    def make_csv(header: list[str], *rows: list[str], separator: str = ",") -> str:
        return "\r\n".join(separator.join(cells) for cells in (header, *rows))

    rows = [
        make_index_fields(1),
        make_index_fields(2, kp=""),
        make_index_fields(3, ap="n/a"),
        make_index_fields(4)[:24],
    ]
    rows += [
        make_index_fields(5)[:20],
        make_index_fields(6) + ["x"],
        make_index_fields(1, kp=-1),
        ["2025", "02", "30"],
        [""],
    ]
    return [
        (1, 1, make_timestamp(2, 5), make_csv(HEADER, *rows, separator=" , ")),
        (
            2,
            1,
            make_timestamp(6),
            make_csv(HEADER, *rows, make_index_fields(1, kp="1e0")),
        ),
        (
            3,
            2,
            make_timestamp(3),
            make_csv(
                HEADER[::-1],
                make_index_fields(2, ap=50)[::-1],
                make_index_fields(2, kp="")[::-1],
            ),
        ),
        (
            4,
            2,
            make_timestamp(3),
            make_csv([*HEADER, "Ap"], [*make_index_fields(2, ap=60), "70"]) + "\n",
        ),
        (
            5,
            3,
            make_timestamp(2),
            make_csv([name.lower() for name in HEADER], make_index_fields(1)),
        ),
        (6, 3, make_timestamp(2), make_csv(HEADER)),
        (
            7,
            3,
            make_timestamp(2),
            make_csv(HEADER[:24], make_index_fields(1)[:24]) + "\r\n",
        ),
        (8, 4, make_timestamp(2), ""),
        (9, 4, make_timestamp(2), None),
    ]


def _make_weather_payloads() -> list[tuple]:
    def make_constant_series(count: int, value: float) -> list[list[float]]:
        return [[value] * count] * 3

    return [
        (
            1,
            1,
            make_timestamp(75),
            make_timestamp(-80),
            make_timestamp(75),
            SECONDS_PER_DAY,
            *make_constant_series(155, 40.0),
        ),
        (
            2,
            1,
            make_timestamp(76),
            make_timestamp(69),
            make_timestamp(73),
            SECONDS_PER_DAY,
            [10.0, NAN, 120.0, 5.0],
            [1.0, 2.0, -3.0, 4.25],
            [None, 1.0, 2.0, 3.0],
        ),
        (
            3,
            1,
            make_timestamp(76),
            make_timestamp(72, 23),
            make_timestamp(73, 1),
            SECONDS_PER_DAY,
            *make_constant_series(1, 77.0),
        ),
        (
            4,
            2,
            make_timestamp(80),
            make_timestamp(9),
            make_timestamp(9, 4.5),
            3_600,
            *make_constant_series(5, 1.0),
        ),
        (
            5,
            2,
            make_timestamp(80),
            make_timestamp(8),
            make_timestamp(11),
            SECONDS_PER_DAY,
            [1.0, 2.0, 3.0],
            [1.0, 2.0],
            [1.0, 2.0, 3.0],
        ),
        (
            6,
            2,
            make_timestamp(80),
            make_timestamp(8),
            make_timestamp(9),
            SECONDS_PER_DAY,
            None,
            [1.0],
            [1.0],
        ),
        (
            7,
            2,
            make_timestamp(80),
            None,
            make_timestamp(9),
            SECONDS_PER_DAY,
            *make_constant_series(1, 1.0),
        ),
        (
            8,
            2,
            make_timestamp(80),
            make_timestamp(9),
            make_timestamp(8),
            SECONDS_PER_DAY,
            *make_constant_series(0, 1.0),
        ),
        *(
            (
                9 + n,
                2,
                make_timestamp(80),
                make_timestamp(8),
                make_timestamp(9),
                step,
                *make_constant_series(1, 1.0),
            )
            for n, step in enumerate((0, -SECONDS_PER_DAY, None, 2**62))
        ),
        (
            13,
            6,
            make_timestamp(74),
            make_timestamp(-3),
            make_timestamp(72),
            SECONDS_PER_DAY,
            *make_constant_series(75, 12.35),
        ),
        (
            14,
            8,
            make_timestamp(80),
            make_timestamp(8),
            make_timestamp(11),
            SECONDS_PER_DAY,
            *make_constant_series(3, 0.0),
        ),
    ]


def _make_solar_archive(rng: random.Random) -> list[tuple]:
    def make_time_series(hours: list[int | None]) -> list[list]:
        timestamps = [
            None if hour is None else make_timestamp(1, hour) for hour in hours
        ]
        fill_values = (999.9, 999.99, 9999.0, 99.99)
        return [
            timestamps,
            *(
                [
                    _random_value_or_missing(rng, *choices * 2, rng.choice(fill_values))
                    for _ in hours
                ]
                for choices in _SOLAR_CHOICES
            ),
        ]

    return [
        (
            1,
            1,
            make_timestamp(40),
            *make_time_series([hour for hour in range(0, 720, 2) if hour // 24 != 14]),
        ),
        (2, 1, make_timestamp(41), *make_time_series([50, 52, None, 52, 53, 194])),
        (3, 1, make_timestamp(39), *make_time_series([50, 51])),
        (
            4,
            2,
            make_timestamp(40),
            [make_timestamp(1), make_timestamp(2), make_timestamp(3)],
            [9999.0, 400.0, None],
            [999.9] * 3,
            [1.0, NAN, 99.99],
            [2.0] * 3,
        ),
        (
            5,
            2,
            make_timestamp(41),
            [make_timestamp(1), make_timestamp(2)],
            [1.0],
            [1.0, 1.0],
            [1.0, 1.0],
            [1.0, 1.0],
        ),
        (6, 3, make_timestamp(41), None, None, None, None, None),
    ]


def _make_solar_feed_files(rng: random.Random) -> list[tuple]:
    def make_json(header: list[str], hours: list[int], *extra_rows: object) -> str:
        def make_cell(name: str, hour: int) -> str | None:
            value = rng.choice(
                ("4.5", "430", "-2.25", "0.5", "7", "11", None, "n/a", "", "1e3", " 5")
            )
            return f"{make_timestamp(3, hour)}.000" if name == "time_tag" else value

        return json.dumps(
            [
                header,
                *([make_cell(name, hour) for name in header] for hour in hours),
                *extra_rows,
            ],
            indent=1,
        )

    plasma_header = ["time_tag", "density", "speed", "temperature"]
    mag_header = ["bt", "bz_gsm", "time_tag", "bz_gsm"]
    week_hours = list(range(0, 190, 2))
    invalid_timestamps = (
        "2025-02-30 00:00:00.000",
        "2025-03-05 24:00:00.000",
        "2025-03-05 00:00:60.000",
        "2025-03-05 00:00:00",
    )
    malformed_rows = [
        [timestamp, "1", "2", "3"] for timestamp in (*invalid_timestamps, None)
    ] + [[], None, [f"{make_timestamp(5, 2)}.000", "1"]]
    return [
        (
            1,
            1,
            make_timestamp(10, 3),
            make_json(plasma_header, [*week_hours, 4, 6], *malformed_rows),
            make_json(mag_header, [*week_hours[::-1], 7]),
        ),
        (
            2,
            1,
            make_timestamp(10, 9),
            make_json(plasma_header[::-1], week_hours),
            make_json(mag_header, week_hours),
        ),
        (
            3,
            2,
            make_timestamp(11),
            make_json(plasma_header, week_hours),
            make_json(mag_header, [hour for hour in week_hours if hour // 24 != 3]),
        ),
        (
            4,
            2,
            make_timestamp(10),
            make_json(plasma_header, week_hours)[:-20],
            make_json(mag_header, [1]),
        ),
        (
            5,
            2,
            make_timestamp(10),
            make_json(["time_tag", "Density", "speed", "temperature"], [1]),
            None,
        ),
        (6, 3, make_timestamp(10), "[]", '{"error": "busy"}'),
        (
            7,
            3,
            make_timestamp(10),
            make_json(plasma_header, [1]) + " trailing",
            json.dumps([mag_header, ["1", 2.5, f"{make_timestamp(3)}.000"]]),
        ),
    ]


def _make_readings(rng: random.Random, choices: list[tuple[float, ...]]) -> list[tuple]:
    timestamps = [
        None,
        *(
            make_timestamp(n, hour)
            for n in (7, 8, 9, 12)
            for hour in (0, 2.5, 2.5001, 23.9999)
        ),
    ]
    rows = [
        (
            n,
            probe,
            rng.choice(timestamps),
            *(
                _random_value_or_missing(rng, *values, missing=0.3)
                for values in choices
            ),
            make_timestamp(n % 3 + 12),
        )
        for n, probe in enumerate([1] * 60 + [2] * 12 + [3], start=1)
    ]
    rows += [
        (900, 4, None, *[None] * len(choices), make_timestamp(12)),
        (901, 5, make_timestamp(7), *[NAN] * len(choices), make_timestamp(12)),
    ]
    rows += rng.sample(rows, 15)
    rng.shuffle(rows)
    return rows


def _make_forecast_log(rng: random.Random) -> list[tuple]:
    probabilities = (0.0, 0.075, 0.2, 0.39999, 0.4, 0.5, 0.6, 0.99999, 1.0)
    rows = [
        (
            forecast_id,
            rng.choice((1, 2, 8)),
            day(rng.randint(28, 35)),
            rng.randint(1, 3),
            _random_value_or_missing(rng, *probabilities),
        )
        + (rng.randint(1, 2), make_timestamp(30))
        for forecast_id in range(1, 220)
    ]
    rows += [
        (300, 4, day(61), 4, 0.3, 1, make_timestamp(60)),
        (301, 4, day(61), 4, 0.7, 2, make_timestamp(60)),
    ]
    rows += [
        (302, 4, day(62), 5, 0.9, 1, make_timestamp(60)),
        (303, 4, day(60), 5, 0.1, 2, make_timestamp(60)),
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows
