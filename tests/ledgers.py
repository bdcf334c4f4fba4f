"""Helpers for building small test ledgers. All addresses, reports and corrupted lines are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.sources.layouts import Layout
from chaintally.sources.ledger import SCHEMAS

# 2015-09-01 00:00:00 UTC
SEPTEMBER_2015 = 1_441_065_600
DAY = 86_400

_hash_counter = count()


def at(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch_seconds)


def make_txn(
    sender: str | None,
    recipient: str | None,
    value: int | None = 1,
    time: int | None = SEPTEMBER_2015,
    **overrides,
) -> dict:
    """Build a transaction row with a unique hash."""
    defaults = {
        "hash": f"0x{next(_hash_counter):06x}",
        "gas": 21_000,
        "gas_price": 10,
        "input": "0x",
    }
    return {
        **defaults,
        "from_address": sender,
        "to_address": recipient,
        "value": value,
        "block_timestamp": time,
        **overrides,
    }


def line(layout: Layout, **fields) -> str:
    """Build a CSV export line from the given fields, leaving the others empty."""
    return ",".join(
        "" if fields.get(name) is None else str(fields[name]) for name in layout.fields
    )


def make_line_rows(
    lines: Iterable[str],
    file_name: str = "a.csv",
    received: float = 0,
    first_id: int = 0,
) -> list[dict]:
    """Build the line table rows for a single file."""
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "received_at": at(received),
            "line": text,
        }
        for line_id, text in enumerate(lines, start=first_id)
    ]


def feed(feed_id: int, fetched_at: float, *records: dict | None) -> dict:
    body = json.dumps(
        {
            "success": True,
            "result": {f"k{index}": record for index, record in enumerate(records)},
        }
    )
    return {"feed_id": feed_id, "fetched_at": at(fetched_at), "body": body}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a ledger table name. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_ledger(ledger_dir: Path, **tables: list[dict]) -> str:
    """Write all ledger tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), ledger_dir / f"{name}.parquet"
        )
    return str(ledger_dir)


def read_table(ledger_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{ledger_dir}/{name}.parquet").to_pylist()


def deduplicate_by_hash(txns: Iterable[dict]) -> list[dict]:
    return list({row["hash"]: row for row in txns}.values())
