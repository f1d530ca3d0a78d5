"""The declared schemas of the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ringback.errors import MissingColumnError
from ringback.functions.dates import parse_timestamp
from ringback.functions.expressions import named
from ringback.functions.numbers import to_integer
from ringback.functions.rendering import format_value

CALLS = "calls_report_accumulated"
CASES = "sales_verification"
CONTACTS = "contacts"
SURVEYS = "surveys"
QUESTIONS = "survey_questions"
RESPONSES = "survey_responses"
REGISTRATIONS = "registrations_surveys"
ARCHIVE = "call_sheet_archive"

# Accepted names for a source's phone column.
PHONE_COLUMNS = ("phone", "main_contact")

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()
_DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    CALLS: _build_schema(
        id=_LONG,
        name=_STRING,
        phone=_STRING,
        created_at=_TIMESTAMP,
        updated_at=_TIMESTAMP,
    ),
    CASES: _build_schema(
        id=_LONG,
        updated_at=_TIMESTAMP,
        main_contact=_STRING,
        verification_type=_STRING,
        survey_id=_LONG,
        first_name=_STRING,
        last_name=_STRING,
        country=_STRING,
        start=_STRING,
        sn_mod=_STRING,
        team_leader=_STRING,
        call_attempts=_LONG,
        cx_agent=_STRING,
        last_call_time=_TIMESTAMP,
        recent_disposition=_STRING,
        metadata=_STRING,
        activator_label=_STRING,
        activator_id=_STRING,
        survey_region=_STRING,
        survey_channel=_STRING,
        product_name=_STRING,
        alternative_phone_label=_STRING,
        residence_level1=_STRING,
        residence_level2=_STRING,
        residence_level3=_STRING,
        preferred_language_to_be_called=_STRING,
        submission_time=_TIMESTAMP,
        territory_sales_manager=_STRING,
        processing_date=_DATE,
        created_at=_TIMESTAMP,
        notes=_STRING,
        is_verified=BooleanType(),
        follow_up_agent=_STRING,
        preferred_time_to_be_called=_STRING,
        preferred_time_to_be_called_cx=_STRING,
        status=_STRING,
        priority=_STRING,
        biomass_prospect_delivery_date=_DATE,
    ),
    CONTACTS: _build_schema(
        id=_LONG,
        first_name=_STRING,
        last_name=_STRING,
        phone=_STRING,
        created_at=_TIMESTAMP,
    ),
    SURVEYS: _build_schema(id=_LONG, title=_STRING),
    QUESTIONS: _build_schema(
        id=_LONG, survey_id=_LONG, question=_STRING, topic=_STRING, status=_STRING
    ),
    RESPONSES: _build_schema(
        id=_LONG, survey_question_id=_LONG, contact_id=_LONG, answer=_STRING
    ),
    REGISTRATIONS: _build_schema(
        id=_LONG, main_contact=_STRING, sn_mod=_STRING, team_leader=_STRING
    ),
    ARCHIVE: _build_schema(
        name=_STRING,
        phone=_STRING,
        sn_mode=_STRING,
        call_status=_STRING,
        sn_cc=_STRING,
        cc_phone=_STRING,
        cc_name=_STRING,
        cc_alternative_phone=_STRING,
        call_max_date=_STRING,
        start_date=_STRING,
        call_agent=_STRING,
        call_attempts=_STRING,
        primary_fuel=_STRING,
        country=_STRING,
        source_callsheet=_STRING,
    ),
}


def phone_column(columns: Sequence[str]) -> str | None:
    """Return the phone column's name, if any, preferring ``phone`` to ``main_contact``."""
    return next((name for name in PHONE_COLUMNS if name in columns), None)


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename, reorder and cast a source's columns to match its declared schema.

    Undeclared columns are appended unchanged. Raises :class:`MissingColumnError` if a declared
    column is missing.
    """
    schema = SCHEMAS[table_name]
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df

    phone_col = phone_column(df.columns)
    column_mapping = {
        name: phone_col if name in PHONE_COLUMNS else name for name in schema.names
    }
    missing = [
        name
        for name, source_name in column_mapping.items()
        if source_name not in source_types
    ]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )

    columns = [
        _try_cast(
            named(source_name), source_types[source_name], schema[name].dataType
        ).alias(name)
        for name, source_name in column_mapping.items()
    ]
    extra_columns = (
        named(name)
        for name in source_types
        if name not in {*column_mapping, *column_mapping.values()}
    )
    return df.select(*columns, *extra_columns)


def count_cast_failures(df: DataFrame, table_name: str) -> dict[str, int]:
    """Count the values that :func:`conform_to_schema` casts to null, per affected column.

    The data is scanned only if a column's type differs from its declared type.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    agg_exprs = []
    for field in SCHEMAS[table_name]:
        if source_types.get(field.name, field.dataType) != field.dataType:
            value = named(field.name)
            cast_value = _try_cast(value, source_types[field.name], field.dataType)
            agg_exprs.append((F.count(value) - F.count(cast_value)).alias(field.name))
    counts = df.agg(*agg_exprs).first().asDict() if agg_exprs else {}
    return {name: count for name, count in counts.items() if count}


def _try_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to ``target_type``. Values that cannot be converted become null."""
    if source_type == target_type:
        return value
    if target_type == _STRING:
        return format_value(value, source_type)
    if target_type == _LONG and not isinstance(source_type, IntegralType | DecimalType):
        return to_integer(format_value(value, source_type))
    if target_type in (_TIMESTAMP, _DATE) and source_type == _STRING:
        return parse_timestamp(value).cast(target_type)
    return value.try_cast(target_type)
