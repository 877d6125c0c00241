"""Test data builders. All names, prices and malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.staging import stage_prices
from gridtally.schemas import (
    LANDED_COLUMNS,
    PRICE_TYPE,
    VENDOR_COLUMNS,
    build_string_schema,
)
from gridtally.sources.datasets import stream_table
from gridtally.sources.reports import split_records
from gridtally.sources.tables import create_local_df

HEADER = ",".join(["H", *VENDOR_COLUMNS])
REPORT_HEADER_LINES = [
    "C,Made-up prices",
    "C,",
    "C,",
    "C,",
    HEADER,
    "H,Date,String,String,String,String,Number,Number,Number,Number",
]


def make_report(*records: str) -> str:
    return "".join(f"{line}\n" for line in [*REPORT_HEADER_LINES, *records])


def make_record(
    name: str,
    price: object,
    hour: object = "01",
    date: str = "03/17/2026",
    location_id: str = "1",
) -> str:
    return f"D,{date},{hour},{location_id},{name},NODE,{price},{price},0,0"


# Covers duplicate names, a tied peak, hour 24, a blank line, a quoted comma, and negative and unparseable prices.
SAMPLE_REPORT = make_report(
    "D,03/17/2026,01,9,ALPHA,NODE,10.00,9.00,0.50,0.50",
    "D,03/17/2026,01,10,ALPHA,NODE,30.00,29.00,0.50,0.50",
    "D,03/17/2026,02,9,ALPHA,NODE,50.00,49.00,0.50,0.50",
    "D,03/17/2026,24,9,ALPHA,NODE,50.00,49.00,0.50,0.50",
    "",
    'D,03/17/2026,01,20,"BETA, EAST",ZONE,-5.00,9.00,-14.50,0.50',
    'D,03/17/2026,02,20,"BETA, EAST",ZONE,50.00,49.00,0.50,0.50',
    "D,03/17/2026,01,30,GAMMA,HUB,40.00,39.00,0.50,0.50",
    "D,03/17/2026,02,30,GAMMA,HUB,oops,,,",
    "T,8 data records",
)
SAMPLE_DAY = dt.date(2026, 3, 17)


def utc(text: str) -> dt.datetime:
    """Parse ``2026-03-17 04:00`` as a UTC datetime. A bare time such as ``04:00`` uses ``SAMPLE_DAY``."""
    return dt.datetime.fromisoformat(
        text if "-" in text else f"{SAMPLE_DAY} {text}"
    ).replace(tzinfo=dt.UTC)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware UTC timestamps."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    utc_columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    records = zip(*(column.to_pylist() for column in utc_columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name) -> list:
    return [value for (value,) in rows(df, name)]


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_records_df(
    spark: SparkSession, contents: Mapping[str, str | None]
) -> DataFrame:
    return split_records(
        create_local_df(spark, contents.items(), "file_path string, content string")
    )


def make_landed_row(
    name: str | None,
    price: object,
    hour: object = 1,
    date: str | None = "03/17/2026",
    **more,
) -> dict:
    values = {
        "location_name": name,
        "locational_marginal_price": price,
        "hour_ending": hour,
        "market_date": date,
    }
    return {
        "location_id": "1",
        "location_type": "NODE",
        "source_file": "a.csv",
        "load_id": "1",
        **values,
        **more,
    }


def make_landed_df(spark: SparkSession, landed_rows: Iterable[dict]) -> DataFrame:
    numbered_rows = [
        {"source_row_number": 7 + index, "row_id": index, **row}
        for index, row in enumerate(landed_rows)
    ]
    string_rows = [
        [None if row.get(name) is None else str(row[name]) for name in LANDED_COLUMNS]
        for row in numbered_rows
    ]
    return create_local_df(spark, string_rows, build_string_schema(*LANDED_COLUMNS))


def make_staged_df(spark: SparkSession, landed_rows: Iterable[dict]) -> DataFrame:
    return stage_prices(make_landed_df(spark, landed_rows))


def make_landed_series(
    name: str, values: Iterable, measure: str = "locational_marginal_price", **more
) -> list[dict]:
    """Build landed rows for consecutive hours starting on 1 January 2026. A None value skips that hour."""
    hourly_values = [
        (dt.date(2026, 1, 1) + dt.timedelta(index // 24), index % 24 + 1, value)
        for index, value in enumerate(values)
    ]
    return [
        make_landed_row(name, 0, hour, f"{day:%m/%d/%Y}", **more) | {measure: value}
        for day, hour, value in hourly_values
        if value is not None
    ]


def make_hourly_prices_df(
    spark: SparkSession, series: Mapping[str, Iterable], start: str = "2026-01-05 05:00"
) -> DataFrame:
    """Build hourly prices, by default starting on a Monday at midnight market time. A None value skips that hour."""
    records = [
        (name, utc(start) + dt.timedelta(hours=index), Decimal(f"{price:.9f}"))
        for name, prices in series.items()
        for index, price in enumerate(prices)
        if price is not None
    ]
    return create_local_df(
        spark,
        records,
        f"location_name string, window_start timestamp, price {PRICE_TYPE}",
    )


def event(time: str, name: str | None = "A", price: object = "10", **more) -> str:
    timestamp = f"{utc(time):%Y-%m-%d %H:%M:%S}+00:00"
    return json.dumps(
        {
            "market_timestamp_utc": timestamp,
            "location_name": name,
            "lmp_total": price,
            **more,
        }
    )


def flush(time: str) -> str:
    return event(time, "", "", replay_control="watermark_flush")


class MessageFeed:
    """A file-backed message source. Each ``send`` appends one Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        (folder / "price_messages.parquet").mkdir(parents=True)

    def send(self, *payloads: str | None, partition: int = 0) -> MessageFeed:
        message_ids = list(range(self.sent, self.sent + len(payloads)))
        messages = {
            "message_id": message_ids,
            "topic_partition": [partition] * len(message_ids),
            "message_offset": [1000 + message_id for message_id in message_ids],
            "published_at": [
                utc("00:00") + dt.timedelta(seconds=message_id)
                for message_id in message_ids
            ],
            "payload": pa.array(payloads, pa.string()),
        }
        pq.write_table(
            pa.table(messages),
            self.folder / "price_messages.parquet" / f"{self.sent}.parquet",
        )
        self.sent += len(message_ids)
        return self

    def stream(self) -> DataFrame:
        return stream_table(self.spark, str(self.folder), "price_messages")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
