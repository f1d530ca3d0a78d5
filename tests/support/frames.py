"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringback.sources import schemas
from ringback.sources.catalog import Sources

TABLES = {
    "calls": schemas.CALLS,
    "cases": schemas.CASES,
    "contacts": schemas.CONTACTS,
    "surveys": schemas.SURVEYS,
    "questions": schemas.QUESTIONS,
    "responses": schemas.RESPONSES,
    "registrations": schemas.REGISTRATIONS,
    "archive": schemas.ARCHIVE,
}


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, returning None for missing or empty input."""
    return datetime.fromisoformat(text) if text else None


def sale(sale_id: int, phone: str | None = None, **fields: object) -> dict:
    """Build a sales verification case row. Unspecified fields are null."""
    defaults = {"verification_type": "SALES_VERIFICATION"}
    return {"id": sale_id, "main_contact": phone, **defaults, **fields}


def call(
    call_id: int, phone: str | None, created: str | None, **fields: object
) -> dict:
    """Build a call row. ``updated_at`` equals ``created_at`` unless overridden in ``fields``."""
    timestamps = {
        "created_at": parse_timestamp(created),
        "updated_at": parse_timestamp(created),
    }
    return {"id": call_id, "phone": phone, **timestamps, **fields}


def contact(
    contact_id: int, phone: str | None, created: str = "2025-01-10", **fields
) -> dict:
    """Build a survey contact row, created after the cutoff by default."""
    return {
        "id": contact_id,
        "phone": phone,
        "created_at": parse_timestamp(created),
        **fields,
    }


def question(question_id: int, text: str | None, survey_id: int | None = 8) -> dict:
    """Build a survey question row."""
    return {"id": question_id, "survey_id": survey_id, "question": text}


def make_response(
    row_id: int, question_id: int, contact_id: int | None, answer: str | None
) -> dict:
    """Build a survey response row."""
    return {
        "id": row_id,
        "survey_question_id": question_id,
        "contact_id": contact_id,
        "answer": answer,
    }


def make_registration(
    row_id: int, phone: str | None, serial: str | None, leader: str | None = None
):
    """Build a product registration row."""
    return {
        "id": row_id,
        "main_contact": phone,
        "sn_mod": serial,
        "team_leader": leader,
    }


def checklist(**corrections: object) -> str:
    """Build metadata as a Python literal string, with one unverified item per correction."""
    items = [
        {"name": k, "verified": False, "update_to": v} for k, v in corrections.items()
    ]
    return repr({"verification": items})


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the source table's schema."""
    schema = to_arrow_schema(schemas.SCHEMAS[table])
    if table == schemas.ARCHIVE:
        schema = schema.append(pa.field("remarks", pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_sources(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    assert rows.keys() <= TABLES.keys()
    for short_name, table in TABLES.items():
        write_table(data_dir / f"{table}.parquet", table, rows.get(short_name, []))
    return str(data_dir)


def make_sources(
    spark: SparkSession, data_dir: Path, **rows: Sequence[Mapping]
) -> Sources:
    """Write the source tables with :func:`write_sources` and load them as ``Sources``."""
    return Sources.from_folder(spark, write_sources(data_dir, **rows))


def make_df(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order, with None values first."""
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark, f"place int, value {data_type}", list(enumerate(values))
    ).repartition(1)
    results = dict(df.select("place", column_fn(col("value"))).collect())
    return [results[index] for index in range(len(values))]
