"""Synthetic tables with many data quality issues and skew: one series has a third of all sales."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from kilocast.schema import CODES
from tests.support import day

_CODE_FIELDS = [(code, pa.int64()) for code in CODES]
_SALES_FIELDS = [("sale_date", pa.date32()), *_CODE_FIELDS, ("sales_kg", pa.float64())]
_EDGE_CASE_WEIGHTS = [None, nan, inf, -inf, -3.0, 0.0, -0.0, 5.0, 5.0, 5.0]
_FORECAST_RUNS = [(60, 30), (80, 7), (96, 7), (100, 7), (100, 30)]


def write_tables(folder):
    rng = random.Random(7)
    history = [(3 * i, *_random_sale(rng, 1, 100)) for i in range(1500)]
    history += [(9000 + i, day(85), 1, 9, 1, 1, 1, 5.0) for i in range(150)]
    history.append((9999, day(101), 1, 9, 1, 1, 1, 1e9))
    rng.shuffle(history)
    _write(folder, "sales_history", [("row_id", pa.int64()), *_SALES_FIELDS], history)

    first_arrival = datetime(2024, 4, 10, 23, 30)
    feed = [
        (i, *_random_sale(rng, 70, 120), first_arrival + timedelta(hours=i))
        for i in range(400)
    ]
    feed.append((400, day(110), 2, 77, 8, 1, 1, 6.0, first_arrival))
    feed += rng.choices(feed, k=40) + [feed[5]] * 100
    fields = [
        ("feed_id", pa.int64()),
        *_SALES_FIELDS,
        ("received_at", pa.timestamp("us")),
    ]
    _write(folder, "sales_feed", fields, feed)

    combinations = sorted(
        {_random_combination(rng) for _ in range(40)} | {(1, 9, 1, 1, 1)}
    )
    forecasts = [
        (
            day(issue_day),
            horizon_days,
            day(issue_day + lead),
            *combination,
            rng.uniform(-2, 30),
        )
        for issue_day, horizon_days in _FORECAST_RUNS
        for lead in range(1, horizon_days + 1)
        for combination in combinations
    ]
    run_fields = [("issued_on", pa.date32()), ("horizon_days", pa.int32())]
    fields = [
        *run_fields,
        ("sale_date", pa.date32()),
        *_CODE_FIELDS,
        ("prediction", pa.float64()),
    ]
    _write(folder, "issued_forecasts", fields, forecasts)


def _random_combination(rng):
    is_hot_key = rng.random() < 1 / 3
    product = 9 if is_hot_key else rng.choice([-4, 2, 10, 11, 12_000_000])
    city = 1 if is_hot_key else rng.randint(1, 4)
    return (product % 2, product, city, rng.randint(1, 5), rng.randint(1, 4))


def _random_sale(rng, first_day, last_day):
    weight = (
        rng.choice(_EDGE_CASE_WEIGHTS)
        if rng.random() < 0.15
        else rng.lognormvariate(2, 1)
    )
    key_values = (day(rng.randint(first_day, last_day)), *_random_combination(rng))
    return (*(None if rng.random() < 0.04 else value for value in key_values), weight)


def _write(folder, name, fields, rows):
    table = pa.table(list(map(list, zip(*rows))), schema=pa.schema(fields))
    pq.write_table(table, folder / f"{name}.parquet")
