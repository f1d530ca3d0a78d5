"""Test how streaming jobs handle crashes and late, duplicate or out-of-order rows."""

import pytest
from pyspark.errors import StreamingQueryException

from ringback.streaming.answers import LatestAnswers
from ringback.streaming.calls import CallDispositions, CallIngest, HourlyCalls
from ringback.streaming.runner import backfill
from ringback.streaming.sales import SaleFollowUp, SerialAlerts
from ringback.streaming.sessions import RedialSessions
from tests.support.frames import (
    TABLES,
    parse_timestamp,
    call,
    checklist,
    contact,
    question,
    make_registration,
    make_response,
    collect_sorted,
    sale,
    make_sources,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on each input batch in order and returns its output.

    The job crashes after writing the last batch but before committing it to the checkpoint,
    forcing a replay on restart.
    """

    def run_job(job_cls, batches, **static_rows):
        class CrashingJob(job_cls):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise RuntimeError("crash staged by the test")

        base_dir = tmp_path / "home"
        job_args = (
            spark,
            str(base_dir),
            make_sources(spark, tmp_path / "static", **static_rows),
        )
        for batch_number, input_batch in enumerate(batches, start=1):
            for name, rows in input_batch.items():
                write_table(
                    base_dir / "inbox" / TABLES[name] / f"{batch_number}.parquet",
                    TABLES[name],
                    rows,
                )
            if batch_number == len(batches):
                with pytest.raises(StreamingQueryException, match="staged by the test"):
                    CrashingJob(*job_args).start().awaitTermination()
            job_cls(*job_args).start().awaitTermination()
        return job_cls(*job_args).read()

    return run_job


def test_ingest_emits_each_version_once_with_its_outcome(run):
    first_batch = [
        call(1, "+1", "2025-06-01"),
        call(2, "+2", "2025-06-01", updated_at=None),
    ]
    second_batch = [
        *first_batch,
        call(1, "+1", "2025-06-01", updated_at=parse_timestamp("2025-05-01")),
        call(3, "unknown", "2020-01-01"),
        call(4, None, None),
    ]
    result_df = run(CallIngest, [{"calls": first_batch}, {"calls": second_batch}])
    assert collect_sorted(result_df, "id", "phone", "outcome") == [
        (1, "1", "accepted"),
        (1, "1", "time_order"),
        (2, "2", "accepted"),
        (3, "", "no_phone"),
        (4, "", "no_created_at"),
    ]


def test_late_call_updates_disposition_only_if_ranked_first(run):
    cases = [sale(1, "+1"), sale(2, "1"), sale(3, "+2"), sale(4, "+2")]
    first_batch = [call(10, "+1", "2025-06-01"), call(11, "+2", "2025-06-01")]
    second_batch = [
        call(12, "1", "2025-06-01"),
        call(13, "+2", "2025-05-01"),
        call(14, "+9", "2025-07-01"),
    ]
    result_df = run(
        CallDispositions, [{"calls": first_batch}, {"calls": second_batch}], cases=cases
    )
    assert collect_sorted(result_df, "phone", "call_id", "sale_id") == [
        ("1", 12, 2),
        ("2", 11, 4),
    ]


def test_hourly_counts_include_arbitrarily_late_rows(run):
    first_batch = [call(1, "+1", "2025-03-30 01:15"), call(2, "+1", "2025-12-01 09:00")]
    second_batch = [
        first_batch[0],
        call(3, "1", "2025-03-30 01:59"),
        call(4, "n/a", "2025-03-30 01:00"),
    ]
    result_df = run(
        HourlyCalls,
        [{"calls": first_batch}, {"calls": [*second_batch, call(5, "+5", None)]}],
    )
    assert collect_sorted(result_df) == [
        (parse_timestamp("2025-03-30 01:00"), 4, 3, 1),
        (parse_timestamp("2025-12-01 09:00"), 1, 1, 1),
    ]


def test_missing_ids_and_phones_affect_hourly_row_counts_but_not_distinct_counts(run):
    incomplete_calls = [
        call(None, None, "2025-06-01 09:00"),
        call(1, "", "2025-06-01 10:00"),
    ]
    updated_calls = [
        call(1, "+1", "2025-06-01 10:30"),
        call(1, "1", "2025-06-01 11:00"),
    ]
    result_df = run(
        HourlyCalls,
        [
            {"calls": incomplete_calls * 2},
            {"calls": []},
            {"calls": incomplete_calls + updated_calls},
        ],
    )
    assert collect_sorted(result_df) == [
        (parse_timestamp("2025-06-01 09:00"), 3, 0, 0),
        (parse_timestamp("2025-06-01 10:00"), 4, 1, 1),
        (parse_timestamp("2025-06-01 11:00"), 1, 1, 1),
    ]


def test_older_response_is_counted_but_does_not_replace_latest_answer(run):
    first_batch = [make_response(5, 59, 1, "['Gas']"), make_response(6, 61, 1, "Yes")]
    second_batch = [make_response(2, 59, 2, "Wood"), make_response(7, 61, 1, "blank")]
    result_df = run(
        LatestAnswers,
        [{"responses": first_batch}, {"responses": second_batch}],
        questions=[question(59, "Fuel"), question(61, "In use")],
        contacts=[contact(1, "+1"), contact(2, "+1")],
    )
    assert collect_sorted(result_df) == [
        ("+1", "Fuel", 5, "Gas", 2),
        ("+1", "In use", 7, None, 2),
    ]


def test_emits_one_alert_per_serial_mismatch(run):
    def make_sale(sale_id, metadata):
        return sale(
            sale_id,
            f"+{sale_id}",
            sn_mod="AB123-01",
            survey_id=sale_id,
            metadata=metadata,
        )

    # The third sale's metadata is intentionally truncated.
    first_batch = [
        make_sale(1, checklist(serial_number="sn cd456")),
        make_sale(2, checklist(serial_number="ab123")),
    ]
    second_batch = [
        make_sale(3, "{'verification': ["),
        make_sale(4, checklist(serial_number="EF789")),
    ]
    registrations = [make_registration(1, None, "CD456-02")]
    result_df = run(
        SerialAlerts,
        [{"cases": first_batch}, {"cases": second_batch}],
        registrations=registrations,
    )
    assert collect_sorted(result_df) == [
        (1, "1", "AB123", "CD456", True),
        (4, "4", "AB123", "EF789", False),
    ]


def test_late_call_merges_two_sessions(run):
    def make_call(call_id, time_of_day):
        return call(call_id, "+1", f"2025-06-01 {time_of_day}")

    first_batch = [
        make_call(1, "09:00"),
        make_call(2, "10:00"),
        make_call(3, "10:30:00.000001"),
    ]
    second_batch = [make_call(4, "09:30"), make_call(5, "08:45"), first_batch[0]]
    assert collect_sorted(
        run(RedialSessions, [{"calls": first_batch}, {"calls": second_batch}])
    ) == [
        (
            "1",
            parse_timestamp("2025-06-01 08:45"),
            parse_timestamp("2025-06-01 10:00"),
            4,
        ),
        ("1", first_batch[2]["created_at"], first_batch[2]["created_at"], 1),
    ]


def test_follow_up_counts_calls_regardless_of_arrival_order(run):
    common_fields = {"created_at": parse_timestamp("2025-06-01")}
    first_batch = {
        "cases": [
            sale(1, "+1", **common_fields),
            sale(3, "+3", **common_fields),
            sale(4, None, **common_fields),
        ],
        "calls": [call(20, "2", "2025-06-02"), call(30, "3", "2025-05-31 23:59")],
    }
    second_batch = {
        "cases": [sale(2, "+2", **common_fields), sale(5, "+2")],
        "calls": [
            call(10, "1", "2025-06-04"),
            call(20, "2", "2025-06-03"),
            call(21, "2", "2025-06-01"),
            call(31, "3", "2025-06-04 00:00:00.000001"),
        ],
    }
    assert collect_sorted(run(SaleFollowUp, [first_batch, second_batch])) == [
        (1, 1, parse_timestamp("2025-06-04"), False),
        (2, 2, parse_timestamp("2025-06-01"), False),
        (3, 0, None, True),
        (4, 0, None, True),
    ]


def test_interrupted_backfill_can_be_rerun(spark, tmp_path):
    class CrashingHourlyCalls(HourlyCalls):
        def store(self, batch_df, batch_id):
            if batch_id == 1:
                raise RuntimeError("crash staged by the test")
            super().store(batch_df, batch_id)

    calls = [
        call(call_id, f"+{call_id % 7}", "2025-06-01 09:30") for call_id in range(30)
    ]
    job_args = (
        spark,
        str(tmp_path / "home"),
        make_sources(spark, tmp_path / "static", calls=calls),
    )
    with pytest.raises(StreamingQueryException, match="staged by the test"):
        backfill(CrashingHourlyCalls(*job_args))
    backfill(HourlyCalls(*job_args))
    assert collect_sorted(HourlyCalls(*job_args).read()) == [
        (parse_timestamp("2025-06-01 09:00"), 30, 30, 7)
    ]
