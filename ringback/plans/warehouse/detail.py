"""The verification detail table: one row per customer phone, with all columns as strings.

Each row is the phone's latest sale or call, with its survey answers and checklist as columns.
Deduplication runs on a narrow projection. The wide sales table is joined last, so it is shuffled
only once and only the selected records are cleaned.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    when,
)
from pyspark.sql.types import StringType, StructType

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.checklists import parse_checklist, diagnose_empty_checklist
from ringback.functions.expressions import named
from ringback.functions.labels import standard_country
from ringback.functions.numbers import clean_id
from ringback.functions.phones import digits_only
from ringback.functions.rendering import format_value
from ringback.functions.text import clean_cell, split_name
from ringback.operators.columns import (
    collect_headers,
    column_name_of,
    require_unique_names,
    sanitize_names,
    union_by_name,
)
from ringback.operators.joins import lookup_join
from ringback.operators.partitioning import repartition_if_small, task_count
from ringback.operators.ranking import latest_per_key
from ringback.plans.calls.dispositions import RECORD_COLUMNS, join_latest_calls_to_sales
from ringback.plans.checklists.items import (
    REQUIRED_ITEMS,
    item_values,
    item_columns,
    include_required_items,
)
from ringback.plans.surveys.answers import (
    count_duplicate_answers,
    last_answers,
    pivot_answers,
    report_duplicate_answers,
    select_questions,
)
from ringback.sources import schemas
from ringback.sources.catalog import Sources, filter_after_cutoff
from ringback.sources.scratch import materialize_all, scratch_path
from ringback.sources.tables import KeyedTable

log = logging.getLogger(__name__)

# Answer column used by the master call sheet. It is always present.
FUEL_COLUMN = "what_fuel_do_you_use_most_in_your_household_to_cook_"

DETAIL_SOURCES = (
    schemas.CALLS,
    schemas.CASES,
    schemas.CONTACTS,
    schemas.QUESTIONS,
    schemas.RESPONSES,
    schemas.REGISTRATIONS,
)

FIXED_COLUMNS = ("phone", "id", "updated_at", *RECORD_COLUMNS, "source_callsheet")


@dataclass(frozen=True)
class DetailLayout:
    """The data-dependent columns of the detail table.

    The default layout contains only the columns that are always present. It requires no data
    scan, so jobs that need no other columns should prefer it to :func:`discover_layout`.

    Attributes:
        questions: Names of the answer columns.
        items: Names of the checklist items.
        answers: Answers materialized during discovery, if any. Reused to avoid a second scan.
        checklists: Parsed checklists materialized during discovery, if any. Reused in the same way.
    """

    questions: tuple[str, ...] = (FUEL_COLUMN,)
    items: tuple[str, ...] = REQUIRED_ITEMS
    answers: DataFrame | None = None
    checklists: DataFrame | None = None

    @property
    def columns(self) -> list[str]:
        """The fixed, answer and checklist column names, in table order."""
        return [*FIXED_COLUMNS, *self.questions, *item_columns(self.items)]


CORE_LAYOUT = DetailLayout()


def discover_layout(sources: Sources, rules: Rules = DEFAULT_RULES) -> DetailLayout:
    """Discover all answered questions and checklist items, including those of superseded sales.

    The same Spark job counts duplicate answers and unparseable checklists, and both are reported.
    The layout is valid only for the given sources and rules.
    """
    answers, checklists = materialize_all(
        answers=last_answers(sources, rules),
        checklists=_parse_checklists(sources.sales(rules)),
    )
    questions = count_duplicate_answers(answers).select(
        lit("question").alias("kind"),
        column_name_of(col("question")).alias("name"),
        col("repeated_cells").alias("total"),
    )
    header_rows = collect_headers(union_by_name([questions, _count_items(checklists)]))
    question_rows, item_rows, problem_rows = (
        [row for row in header_rows if row.kind == kind]
        for kind in ("question", "item", "problem")
    )

    report_duplicate_answers(sum(row.total for row in question_rows), rules)
    for problem in problem_rows:
        log.warning(
            "%d sales are kept without their checklist: %s", problem.total, problem.name
        )
    names = [row.name for row in question_rows]
    return DetailLayout(
        questions=tuple(names if FUEL_COLUMN in names else [*names, FUEL_COLUMN]),
        items=include_required_items(row.name for row in item_rows),
        answers=answers,
        checklists=checklists.drop("problem"),
    )


def build_detail(
    sources: Sources, layout: DetailLayout = CORE_LAYOUT, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the detail table with the ``layout`` columns, then any undeclared sales columns.

    Raises :class:`ColumnNameError` on duplicate column names.
    """
    sales = sanitize_names(sources.sales(rules))
    declared_columns = schemas.SCHEMAS[schemas.CASES].names
    extra_fields = [
        field for field in sales.schema if field.name not in declared_columns
    ]
    columns = [*layout.columns, *(field.name for field in extra_fields)]
    require_unique_names(columns)

    team_leaders = sources.registrations.select(
        col("id").alias("survey_id"), col("team_leader").alias("registered_leader")
    )
    records = get_latest_records(sources.calls, sales, rules)
    if layout.questions:
        # Both sides are still partitioned by phone here, so this join needs no shuffle.
        records = records.join(
            _answers_by_phone(sources, layout, rules), "phone", "left"
        )
    records = lookup_join(
        records, team_leaders, "survey_id", ["phone"], key_source=sales
    )

    # Pack dynamically named columns into arrays to avoid column name collisions.
    sale_fields = sales.select(
        col("id").alias("sale_id"),
        *(name for name in RECORD_COLUMNS if name != "survey_id"),
        "metadata",
        array(
            *(format_value(named(field.name), field.dataType) for field in extra_fields)
        ).alias("extras"),
    )
    # The join needs this shuffle anyway. An explicit partition count stops AQE from coalescing
    # the expensive downstream work into a few tasks.
    records = records.repartition(task_count(sales), "sale_id")
    records = records.join(sale_fields, "sale_id")
    if layout.checklists is not None:
        records = records.join(layout.checklists, "sale_id", "left")
    elif layout.items:
        records = records.withColumn("checklist", parse_checklist(col("metadata")))

    is_sale = ~col("is_call")
    return records.select(
        *_fixed_column_exprs(records.schema, rules),
        *(col("answers")[i] for i in range(len(layout.questions))),
        *item_values(col("checklist"), layout.items),
        *(
            when(is_sale, clean_cell(col("extras")[i]))
            for i in range(len(extra_fields))
        ),
    ).toDF(*columns)


def get_latest_records(
    calls: DataFrame, sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest sale or call for each normalized phone, preferring the call on a tie.

    ``id``, ``updated_at`` and ``name`` come from the selected record; ``sale_id`` and
    ``survey_id`` come from the sale that supplies its remaining fields.
    """
    joined = join_latest_calls_to_sales(
        filter_after_cutoff(calls, rules), sales, every_phone=True
    )
    sale = col("newest_sale")
    is_at_least_as_recent = sale["updated_at"].isNull() | (
        col("updated_at") >= sale["updated_at"]
    )
    is_call = coalesce(col("has_call") & is_at_least_as_recent, lit(False))

    def select_latest(call_column: str, sale_field: str) -> Column:
        return when(is_call, col(call_column)).otherwise(sale[sale_field])

    # Select one candidate per raw phone value, then deduplicate by normalized phone.
    candidates = joined.select(
        "phone",
        select_latest("call_id", "id").alias("id"),
        select_latest("updated_at", "updated_at").alias("updated_at"),
        is_call.alias("is_call"),
        select_latest("sale_id", "id").alias("sale_id"),
        select_latest("survey_id", "survey_id").alias("survey_id"),
        when(is_call, col("name")).alias("name"),
    )
    return latest_per_key(
        candidates, ["phone"], ["updated_at", "is_call", "id", "sale_id"]
    )


def detail_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the stored detail table, which supports full overwrites and upserts by phone."""
    return KeyedTable(spark, path, ["phone"])


def verification_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full detail table and return the columns that are always present."""
    sources = Sources.from_folder(spark, data_dir)
    sources.check(*DETAIL_SOURCES)
    table = detail_table(spark, scratch_path(spark, "verification-detail"))
    published = table.replace(build_detail(sources, discover_layout(sources)))
    return published.select(*CORE_LAYOUT.columns)


def _parse_checklists(sales: DataFrame) -> DataFrame:
    """Parse the ``checklist`` of each sale with metadata, recording any failure in ``problem``."""
    metadata = col("metadata")
    return (
        repartition_if_small(
            sales.select("id", "metadata").filter(metadata != ""), "id"
        )
        .withColumn("checklist", parse_checklist(metadata))
        .select(
            col("id").alias("sale_id"),
            "checklist",
            when(col("checklist").isNull(), diagnose_empty_checklist(metadata)).alias(
                "problem"
            ),
        )
    )


def _count_items(checklists: DataFrame) -> DataFrame:
    """Count checklist items and parse failures by ``kind`` (item or problem) and ``name``."""
    names = coalesce(map_keys("checklist"), array_compact(array("problem")))
    return (
        checklists.select(
            when(col("problem").isNull(), "item").otherwise("problem").alias("kind"),
            explode(names).alias("name"),
        )
        .groupBy("kind", "name")
        .agg(count("*").alias("total"))
    )


def _get_validated_answers(
    sources: Sources, column_names: tuple[str, ...], rules: Rules
) -> DataFrame:
    """Return the latest answers, failing if two answered questions map to one requested column."""
    name_expr = column_name_of(col("question"))

    def collect_column_names(df: DataFrame) -> list[str]:
        question_texts = (
            df.filter(name_expr.isin(*column_names)).select("question").distinct()
        )
        return [column for (column,) in question_texts.select(name_expr).collect()]

    answers = last_answers(sources, rules)
    # The rules list the questions, so this collect is small. Scan responses only if names collide.
    question_columns = collect_column_names(select_questions(sources.questions, rules))
    if len(set(question_columns)) < len(question_columns):
        require_unique_names(collect_column_names(answers))
    return answers


def _answers_by_phone(
    sources: Sources, layout: DetailLayout, rules: Rules
) -> DataFrame:
    """Return cleaned ``answers`` per phone in layout order, preferring raw phone ``1`` to ``+1``."""
    answers = layout.answers
    if answers is None:
        answers = _get_validated_answers(sources, layout.questions, rules)
    # Derive column names once per question, not per answer. The rules limit the broadcast size.
    question_texts = (
        select_questions(sources.questions, rules).select("question").distinct()
    )
    name_lookup = broadcast(
        question_texts.withColumn("name", column_name_of(col("question")))
    )
    answers = answers.join(name_lookup, "question").withColumn("question", col("name"))
    pivot_columns = {
        question: f"answer_{i}" for i, question in enumerate(layout.questions)
    }
    cleaned_answers = array(
        *(clean_cell(col(column)) for column in pivot_columns.values())
    )
    pivoted = latest_per_key(
        pivot_answers(answers, pivot_columns), ["phone"], ["raw_phone"]
    )
    return pivoted.select("phone", cleaned_answers.alias("answers"))


def _fixed_column_exprs(schema: StructType, rules: Rules) -> list[Column]:
    """Build cleaned string expressions for the fixed columns of a record joined to its sale."""
    is_call = col("is_call")
    call_name_parts = dict(zip(("first_name", "last_name"), split_name(col("name"))))

    def format_column(name: str) -> Column:
        value = col(name)
        data_type = schema[name].dataType
        if name in call_name_parts:
            value = when(is_call, call_name_parts[name]).otherwise(value)
        return (
            clean_cell(value)
            if data_type == StringType()
            else format_value(value, data_type)
        )

    overrides = {
        "phone": col("phone"),
        "survey_id": clean_id(format_column("survey_id")),
        "country": standard_country(col("country"), rules),
        "team_leader": coalesce(format_column("team_leader"), "registered_leader"),
        "source_callsheet": when(is_call, rules.call_label).otherwise(rules.sale_label),
    }
    return [
        overrides[name] if name in overrides else format_column(name)
        for name in FIXED_COLUMNS
    ]
