"""Test source parsers against hand-computed results. The malformed documents are synthetic."""

import json
import os
from pathlib import Path

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daycast.sources import index_csv, index_text, solar_archive, solar_feeds, weather
from daycast.sources.downloads import import_downloads, read_downloads
from daycast.sources.inputs import read_input, get_schema_ddl
from tests.building import NAN, make_timestamp, day, make_index_fields, index_line
from tests.comparing import collect_sorted_tuples


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), get_schema_ddl(name))


def make_index_file_df(spark, *lines):
    return table(
        spark, "index_files", (1, 1, make_timestamp(20), "nowcast", "\n".join(lines))
    )


def write_downloaded_file(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, (0, 86_400 * (day(9) - day(1).replace(1970, 1, 1)).days + 9_000))


def test_record_line_numbers_account_for_skipped_lines(spark):
    files_df = make_index_file_df(
        spark,
        "# header",
        "",
        index_line(1, kp=-1) + " # note\r",
        "cut 1 2",
        "\t" + index_line(2),
    )
    observation = Observation()
    records = (
        index_text.index_records(files_df, observation)
        .select("line_no", "obs_date", "kp1")
        .collect()
    )
    assert sorted(map(tuple, records)) == [(3, day(1), -1.0), (5, day(2), 2.0)]
    assert observation.get == {"malformed_lines": 1}


def test_selects_last_seven_days_before_dropping_incomplete_days(spark):
    lines = [index_line(n, ap=-1 if n == 9 else 7) for n in (9, 1, 2, 3, 4, 5, 6, 7, 8)]
    complete_days_df = index_text.parse_recent_complete_days(
        make_index_file_df(spark, *lines, index_line(5, ap=30))
    )
    assert collect_sorted_tuples(complete_days_df, "obs_date", "ap") == [
        (day(n), 30.0 if n == 5 else 7.0) for n in range(3, 9)
    ]


def test_unusable_files_report_failure_reason(spark):
    files_df = make_index_file_df(spark, "# only a comment").union(
        make_index_file_df(spark, index_line(1, kp=-1))
    )
    unusable_df = index_text.find_unusable_files(
        index_text.parse_files(files_df.union(make_index_file_df(spark, index_line(1))))
    )
    assert collect_sorted_tuples(unusable_df, "status") == [
        ("empty",),
        ("no_complete_day",),
    ]


def test_csv_columns_are_resolved_by_case_sensitive_name(spark):
    reordered_csv = "\n".join(
        ", ".join(fields[::-1])
        for fields in (index_text.HEADER, make_index_fields(3, ap=21))
    )
    wrong_case_header = (
        ",".join(index_text.HEADER).replace("Ap", "ap").replace("MM", "mm")
    )
    files_df = table(
        spark,
        "index_csv_files",
        (1, 1, make_timestamp(4), reordered_csv),
        (2, 1, make_timestamp(4), wrong_case_header),
    )
    assert collect_sorted_tuples(
        index_csv.check_headers(files_df), "fetch_id", "missing_columns"
    ) == [(1, ""), (2, "MM,Ap")]
    assert collect_sorted_tuples(
        index_csv.parse_complete_lines(files_df), "obs_date", "kp1", "ap"
    ) == [(day(3), 2.0, 21.0)]
    lookup_result_df = index_csv.look_up_day(files_df, lit(day(2)))
    assert collect_sorted_tuples(lookup_result_df, "fetch_id", "status", "ap") == [
        (1, "no_data", None),
        (2, "missing_columns", None),
    ]


def test_latest_weather_falls_back_to_older_fetch_for_incomplete_days(spark):
    payloads_df = table(
        spark,
        "weather_payloads",
        (
            1,
            1,
            make_timestamp(5),
            make_timestamp(1),
            make_timestamp(3),
            86_400,
            [1.0, 1.0],
            [1.0, 1.0],
            [1.0, 1.0],
        ),
        (
            2,
            1,
            make_timestamp(6),
            make_timestamp(1),
            make_timestamp(3),
            86_400,
            [2.0, 2.0],
            [NAN, 2.0],
            [2.0, 2.0],
        ),
        (
            3,
            1,
            make_timestamp(7),
            make_timestamp(1),
            make_timestamp(3),
            86_400,
            [3.0],
            [3.0],
            [3.0],
        ),
        (
            4,
            1,
            make_timestamp(7),
            make_timestamp(1),
            make_timestamp(1, 1),
            3_600,
            [4.0],
            [4.0],
            [4.0],
        ),
    )
    assert collect_sorted_tuples(
        weather.get_latest_weather(payloads_df), "obs_date", "fetch_id"
    ) == [(day(1), 1), (day(2), 2)]
    reasons = collect_sorted_tuples(
        weather.find_invalid_payloads(payloads_df), "fetch_id", "reason"
    )
    assert reasons == [(3, "arrays_do_not_match_steps"), (4, "not_daily")]


def test_archive_deduplication_keeps_latest_record_even_with_fill_value(spark):
    archive_df = table(
        spark,
        "solar_archive",
        (1, 1, make_timestamp(5), [make_timestamp(1)], *[[400.0]] * 4),
        (
            2,
            1,
            make_timestamp(6),
            [make_timestamp(1), None, make_timestamp(1)],
            [1.0, 2.0, 9999.0],
            *[[1.0, 2.0, 3.0]] * 3,
        ),
    )
    assert collect_sorted_tuples(
        solar_archive.parse_archive_hours(archive_df), "epoch_at", "vsw", "bz"
    ) == [(make_timestamp(1), None, 3.0)]


def test_large_feed_is_fully_parsed_when_other_feed_is_malformed(spark):
    readings = [
        ["-1.5", f"{make_timestamp(1, minute / 60):%Y-%m-%d %H:%M:%S}.000"]
        for minute in range(30_000)
    ]
    document = json.dumps([["bz_gsm", "time_tag"], *readings])
    files_df = table(
        spark, "solar_feed_files", (1, 1, make_timestamp(30), '[["time_tag"', document)
    )
    totals_df = (
        solar_feeds.parse_feed_readings(files_df)
        .groupBy("feed")
        .agg(F.max("row_no"), F.sum("bz_gsm"))
    )
    assert collect_sorted_tuples(totals_df) == [("mag", 30_000, -45_000.0)]


def test_downloaded_text_files_are_imported_once(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    inputs_dir = str(tmp_path / "inputs")
    write_downloaded_file(
        downloads_dir / "site_id=7/feed=nowcast/monday.txt",
        index_line(1) + "\n" + index_line(2),
    )
    import_downloads(spark, str(downloads_dir), inputs_dir, "index_files")
    write_downloaded_file(
        downloads_dir / "site_id=8/feed=archive/all.txt", index_line(3)
    )
    import_downloads(spark, str(downloads_dir), inputs_dir, "index_files")
    files_df = read_input(spark, inputs_dir, "index_files")
    assert collect_sorted_tuples(files_df, "site_id", "feed", "fetched_at") == [
        (7, "nowcast", make_timestamp(9, 2.5)),
        (8, "archive", make_timestamp(9, 2.5)),
    ]
    assert index_text.index_records(files_df).count() == 3


def test_reads_downloaded_json_as_weather_payloads_and_solar_feed_files(
    spark, tmp_path
):
    time_axis = {
        "start_at": "2025-03-01T00:00:00",
        "end_at": "2025-03-03T00:00:00",
        "interval_seconds": 86_400,
    }
    measurements = {
        "cloud_cover_mean": [50, None],
        "precipitation_sum": [0.5, 0],
        "sunshine_duration": [9, 9],
    }
    write_downloaded_file(
        tmp_path / "weather/site_id=7/march.json",
        json.dumps(time_axis | measurements, indent=2),
    )
    payloads_df = read_downloads(spark, str(tmp_path / "weather"), "weather_payloads")
    assert collect_sorted_tuples(
        weather.extract_complete_days(payloads_df),
        "site_id",
        "obs_date",
        "precipitation_sum",
    ) == [(7, day(1), 0.5)]

    for feed in ("plasma", "mag"):
        write_downloaded_file(
            tmp_path / f"feeds/probe_id=3/fetch=a/{feed}.json", f'[["{feed}"]]'
        )
    files_df = read_downloads(spark, str(tmp_path / "feeds"), "solar_feed_files")
    assert collect_sorted_tuples(files_df, "probe_id", "plasma_json", "mag_json") == [
        (3, '[["plasma"]]', '[["mag"]]')
    ]
