"""Test the two warehouse tables against a manually verified golden dataset."""

import logging
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import array, col, when

from ringback.config import Rules
from ringback.errors import AnswerConflictError, ColumnNameError
from ringback.plans.warehouse.detail import (
    FUEL_COLUMN,
    DetailLayout,
    build_detail,
    discover_layout,
    get_latest_records,
)
from ringback.sources import schemas
from ringback.sources.tables import Table
from tests.support.frames import (
    parse_timestamp,
    call,
    checklist,
    contact,
    question,
    make_response,
    collect_sorted,
    sale,
    make_sources,
)
from tests.support.golden import GOLDEN

RUN_DATE = date(2025, 6, 1)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return make_sources(spark, tmp_path_factory.mktemp("golden"), **GOLDEN)


def make_golden_sources(spark, folder, **extra_rows):
    return make_sources(
        spark, folder, **{k: rows + extra_rows.get(k, []) for k, rows in GOLDEN.items()}
    )


def test_logs_cast_failures_caused_by_schema_drift(sources, caplog):
    drifted_id = when(col("id") > 12, col("id").cast("string")).otherwise("n/a")
    with caplog.at_level(logging.WARNING):
        sources.replacing(
            {schemas.CALLS: sources.calls.withColumn("id", drifted_id)}
        ).check(schemas.CALLS)
    assert f"2 values of {schemas.CALLS}.id are unreadable" in caplog.text


def test_layout_includes_superseded_sale_columns_and_logs_malformed_metadata(
    spark, tmp_path, caplog
):
    # The second sale's metadata is intentionally truncated.
    extra_sales = [
        sale(0, "+254700000001", metadata=checklist(**{"Product Colour": "red"})),
        sale(6, "+1", metadata="{'verification': [{"),
        sale(7, "+2", verification_type="OTHER", metadata=checklist(ignored="x")),
    ]
    sources = make_golden_sources(spark, tmp_path, cases=extra_sales)
    with caplog.at_level(logging.WARNING):
        layout = discover_layout(sources)
    assert "1 sales are kept without their checklist: malformed" in caplog.text
    assert layout.questions == ("stove_in_use", FUEL_COLUMN)
    assert layout.items[4:] == ("Product Colour",)
    colours = collect_sorted(
        build_detail(sources, layout), "checklist_product_colour_updated_to"
    )
    assert colours == [(None,)] * 4


@pytest.mark.parametrize("text", ["Country?", "Stove in use"])
def test_question_column_name_collision_raises(spark, tmp_path, text):
    extra_rows = {
        "questions": [question(61, text)],
        "responses": [make_response(40, 61, 21, "x")],
    }
    sources = make_golden_sources(spark, tmp_path, **extra_rows)
    with pytest.raises(ColumnNameError):
        build_detail(sources, discover_layout(sources))


def test_phone_without_plus_prefix_takes_precedence_for_all_answers(spark, tmp_path):
    extra_rows = {
        "contacts": [contact(24, "254700000001")],
        "responses": [make_response(40, 92, 24, "Yes")],
    }
    detail_df = build_detail(make_golden_sources(spark, tmp_path, **extra_rows))
    assert collect_sorted(detail_df.filter(col("id") == "12"), FUEL_COLUMN) == [(None,)]


def test_discovered_layout_avoids_rescanning_responses_and_metadata(sources, capsys):
    build_detail(sources, discover_layout(sources)).explain("formatted")
    plan = capsys.readouterr().out
    assert schemas.RESPONSES not in plan and "metadata" not in plan


def test_question_can_share_name_with_internal_column(spark, tmp_path):
    names = ("checklist", "main_contact", "metadata", "name", "raw_phone", "sale_id")
    extra_rows = {
        "questions": [question(61 + n, f"{name}?") for n, name in enumerate(names)],
        "responses": [
            make_response(40 + n, 61 + n, 21, name) for n, name in enumerate(names)
        ],
    }
    detail_df = build_detail(
        make_golden_sources(spark, tmp_path, **extra_rows),
        DetailLayout(questions=names),
    )
    answered_df = detail_df.filter(col("id") == "12")
    assert collect_sorted(answered_df, *names) == [names]
    assert collect_sorted(answered_df, "checklist_serial_number_updated_to") == [
        ("sn: ab1234",)
    ]


def test_strict_rules_reject_repeated_answers(spark, tmp_path):
    sources = make_golden_sources(
        spark, tmp_path, responses=[make_response(40, 59, 21, "Gas")]
    )
    with pytest.raises(AnswerConflictError):
        discover_layout(sources, Rules(repeated_answers="error"))


def test_extra_sale_columns_are_populated_when_latest_record_is_sale(sources):
    cases_df = sources.cases.withColumnRenamed("main_contact", "phone").withColumns(
        {"Loan Term": col("id") * 1.5, "name": array("first_name")}
    )
    detail_df = build_detail(
        sources.replacing({schemas.CASES: cases_df}), DetailLayout((), ())
    )
    assert collect_sorted(detail_df, "id", "loan_term", "name") == [
        ("12", None, None),
        ("2", "3", "Bo"),
        ("3", "4.5", "Chi"),
    ]


def count_table_scans(table_df, result_df):
    """Count scans of a table's files in the result's physical plan, excluding subqueries."""
    leaves = result_df._jdf.queryExecution().sparkPlan().collectLeaves()
    files_per_scan = (
        leaves.apply(i).relation().inputFiles() for i in range(leaves.size())
    )
    return sum(set(files) == set(table_df.inputFiles()) for files in files_per_scan)


def test_get_latest_records_scans_sales_once(sources):
    assert (
        count_table_scans(
            sources.cases, get_latest_records(sources.calls, sources.sales())
        )
        == 1
    )


def test_get_latest_records_handles_nulls_ties_and_duplicates(spark, tmp_path):
    early, late = "2025-06-01", "2025-06-02"

    def make_sale(sale_id, phone, updated_at):
        return sale(
            sale_id,
            phone,
            updated_at=parse_timestamp(updated_at),
            survey_id=sale_id * 100,
        )

    cases = [
        *(
            make_sale(1, None, late),
            make_sale(2, None, early),
            make_sale(3, "n/a", None),
        ),
        *(make_sale(4, "+1", late), make_sale(5, "+1", early)),
        *(make_sale(6, "+2", late), sale(7, "+2")),
        *(
            make_sale(8, "+3", None),
            make_sale(9, "+4", early),
            make_sale(10, "+5", early),
        ),
        *(make_sale(11, "+6", early), make_sale(12, "6", late)),
    ]
    calls = [
        call(20, None, late),
        call(21, "+1", early, name="Loses"),
        call(22, "+2", late, name="Ties"),
        call(23, "+3", early, updated_at=None),
        call(24, "+4", late, updated_at=None),
        call(None, "+5", late),
        call(26, "+6", early),
        call(27, "+7", late),
    ]
    dirty_sources = make_sources(spark, tmp_path, cases=cases * 2, calls=calls * 2)
    assert collect_sorted(
        get_latest_records(dirty_sources.calls, dirty_sources.sales())
    ) == [
        ("", 1, parse_timestamp(late), False, 1, 100, None),
        ("1", 4, parse_timestamp(late), False, 4, 400, None),
        ("2", 22, parse_timestamp(late), True, 7, None, "Ties"),
        ("3", 23, None, True, 8, 800, None),
        ("4", 9, parse_timestamp(early), False, 9, 900, None),
        ("5", None, parse_timestamp(late), True, 10, 1000, None),
        ("6", 12, parse_timestamp(late), False, 12, 1200, None),
    ]
    assert (
        get_latest_records(dirty_sources.calls, dirty_sources.sales().limit(0)).count()
        == 0
    )
    assert (
        get_latest_records(dirty_sources.calls.limit(0), dirty_sources.sales())
        .filter("NOT is_call")
        .count()
        == 7
    )
