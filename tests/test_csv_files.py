"""Tests for reading and writing CSV and JSON files. The malformed lines are synthetic."""

import csv
import json
import re
from datetime import date
from decimal import Decimal
from math import isfinite
from pathlib import Path

from pyspark.sql import functions as F

from kilocast.jobs.ingest import ingest_sales_csv, ingest_saved_forecasts
from kilocast.jobs.publishing import read_city_forecast, publish_by_city
from kilocast.schema import FILE_HEADERS, SALES_COLUMNS, normalize_header
from kilocast.sources.csv_files import read_sales_csv, read_saved_forecasts
from tests.support import day, create_history_df, sale, override_setting, values

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"
HEADER = 'Дата,Категория товара,Товар,Город,Группа клиентов,Формат точки,"Продажи, кг"'
FAULTY_LINES = [
    "2024-01-01,1,11,3,2,4,12.5",
    '"2024-01-01 10:00:00",1.0,"11",3e0,+2,4.,-.5e1',
    "",
    "2024-01-01,,,,,,",
    '2024-01-01,1,9007199254740993,"",2,4,1',
    HEADER,
    " ",
    "2024-01-01,1,11,3,2,4",
    "2024-01-01,1,11,3,2,4,12,5",
    "2023-02-29,1,11,3,2,4,x",
    "2024-1-1,1,11,3,2,4,1",
    '2024-01-01,1,11,3,2,4,"12,5"',
    '2024-01-01,1,11,3,2,4,"a ""b"", c"',
    "2024-01-01,1,11.5,3,2,4,1",
    "2024-01-01,1, 11,3,2,4,1",
    *(
        f"2024-01-01,1,11,3,2,4,{kg}"
        for kg in ("NaN", "Infinity", "1e999", "1d", "0x1", "1_0")
    ),
]


def reference_parse_csv(text):
    """Yield the line number, status and typed values of each data line using Python's CSV reader."""
    header, *lines = re.split("\r?\n", text.removeprefix("\ufeff"))
    column_names = [normalize_header(name) for name in next(csv.reader([header]), [])]
    for line_no, line in enumerate(lines, 2):
        if line:
            status, *parsed_values = reference_parse_line(
                column_names, next(csv.reader([line]))
            )
            yield (line_no, status, *(parsed_values or [None] * 7))


def reference_parse_line(column_names, fields):
    if not set(FILE_HEADERS.values()) <= set(column_names):
        return ["bad_header"]
    if len(fields) != len(column_names):
        return ["field_count"]
    date_field, *numeric_fields = (
        fields[column_names.index(header)] for header in FILE_HEADERS.values()
    )
    try:
        sale_date = date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", date_field)[0])
    except (TypeError, ValueError):
        return ["bad_date"]
    for field in filter(None, numeric_fields):
        if not (re.fullmatch(NUMBER_PATTERN, field) and isfinite(float(field))):
            return ["bad_value"]
    *codes, weight = (Decimal(field) if field else None for field in numeric_fields)
    if any(code % 1 for code in codes if code):
        return ["bad_value"]
    return ["ok", sale_date, *codes, weight and float(weight)]


def create_csv_folder(tmp_path, *file_contents):
    folder = tmp_path / "files"
    folder.mkdir()
    for file_id, text in enumerate(file_contents):
        (folder / f"id-{file_id}.csv").write_bytes(text.encode())
    return str(folder)


def read_output_texts(outputs, pattern):
    return [path.read_text("utf-8") for path in Path(outputs.folder).glob(pattern)]


def test_ingest_matches_reference_parser_and_quarantines_malformed_lines(
    spark, tmp_path, outputs
):
    file_contents = [
        "\n".join([HEADER, *FAULTY_LINES]),
        "\ufeff" + "\r\n".join([HEADER, *FAULTY_LINES, ""]),
        f"Товар,{HEADER}\n77,{FAULTY_LINES[0]}\n",
        f"{HEADER.lower()}\n{FAULTY_LINES[0]}\n",
        f"\n{HEADER}\n",
        "",
    ]
    parsed = ingest_sales_csv(create_csv_folder(tmp_path, *file_contents), outputs)
    expected = [
        (file_id, *line)
        for file_id, text in enumerate(file_contents)
        for line in reference_parse_csv(text)
    ]
    assert (
        values(parsed.lines, "file_id", "line_no", "status", *SALES_COLUMNS) == expected
    )
    quarantined_df = spark.read.parquet(outputs.path("rejected_lines")).filter(
        "file_id = 1"
    )
    assert values(quarantined_df, "text", by="line_no") == FAULTY_LINES[5:]
    assert values(spark.read.parquet(outputs.path("unusable_files")), "file_id") == [
        3,
        4,
        5,
    ]
    assert spark.read.parquet(outputs.path("sales")).count() == 4 + 4 + 1


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    lines = [
        f"2024-01-01,1,1,1,1,1,{line_no}" if line_no % 7 else ""
        for line_no in range(2, 900)
    ]
    folder = create_csv_folder(tmp_path, "\ufeff" + "\r\n".join([HEADER, *lines]))
    with override_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        accepted_df = read_sales_csv(spark, folder).accepted
    assert values(accepted_df, "line_no", "sales_kg") == [
        (n, n) for n in range(2, 900) if n % 7
    ]


def test_saved_forecasts_require_only_date_and_prediction(spark, tmp_path, outputs):
    folder = create_csv_folder(
        tmp_path,
        "prediction,Товар,Дата,prediction\n1.5e-06,x,2024-01-02,9\n,7,2024-01-03,9\n-2,7.0,2024-0",
        "Дата,Город\n2024-01-01,3\n",
    )
    forecasts_df = ingest_saved_forecasts(folder, outputs)
    accepted_rows = values(
        forecasts_df, "line_no", "sale_date", "product", "city", "prediction"
    )
    assert accepted_rows == [(2, day(2), None, None, 1.5e-06)]
    rejected_rows = values(
        spark.read.parquet(outputs.path("rejected_lines")), "file_id", "status"
    )
    assert rejected_rows == [(0, "bad_value"), (0, "field_count"), (1, "bad_header")]


def test_exports_have_russian_headers_bom_iso_dates_and_nulls(spark, outputs):
    outputs.export("sales", create_history_df(spark, map(sale, range(1, 20))))
    outputs.export("sales", create_history_df(spark, [sale(2, 0.1 + 0.2, city=None)]))
    header = ",".join(["row_id", *FILE_HEADERS.values()])
    assert read_output_texts(outputs, "sales.csv/*.csv") == [
        f"\ufeff{header}\n1,2024-01-02,1,1,,1,1,0.30000000000000004\n"
    ]
    (line,) = read_output_texts(outputs, "sales.json/*.json")
    assert '"Дата":"2024-01-02T00:00:00.000"' in line
    assert json.loads(line)["Город"] is None


def test_republishing_removes_stale_cities(spark, outputs):
    def create_forecast_df(*cities):
        sales_df = create_history_df(
            spark, [sale(day_no, city=city) for day_no, city in enumerate(cities, 1)]
        )
        return sales_df.withColumn("prediction", F.lit(2.5))

    publish_by_city(create_forecast_df(1, 2, 3), outputs)
    cities_df = publish_by_city(create_forecast_df(2, 2, 4), outputs)
    assert values(cities_df, "city", "row_count") == [(2, 2), (4, 1)]
    assert values(read_city_forecast(outputs, 2), "sale_date", "city") == [
        (day(1), 2),
        (day(2), 2),
    ]
    exported_df = read_saved_forecasts(
        spark, outputs.path("forecast_by_city.csv")
    ).accepted
    assert values(exported_df, "city") == [2, 2, 4]
