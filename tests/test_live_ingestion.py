"""Tests for the producer, archivers, notifier and end-to-end pipeline across restarts and replays."""

import json
import os
import uuid
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext

from sigmaloom import schemas
from sigmaloom.jobs.chain import run_csv_to_outbox
from sigmaloom.operators.delivery import RetryPolicy
from sigmaloom.sources.alert_files import read_alerts
from sigmaloom.sources.archive import read_archive, read_typed_archive
from sigmaloom.sources.tables import stream_table
from sigmaloom.streaming import ingest
from sigmaloom.streaming.notifier import Outbox, start_notifier
from sigmaloom.streaming.runner import ONCE, RunConfig
from tests.support import (
    add_parquet_file,
    encode_record_data,
    make_envelope,
    delete_last_commit,
    make_reading,
    make_stream_record,
    collect_tuples,
    write_file,
)

HEADER = "timestamp,product_id,thickness\n"


def record_delivery(inbox_dir, text):
    """Act as a fake sink by writing one file per delivery from the executors."""
    write_file(Path(inbox_dir, uuid.uuid4().hex), text)


def read_recorded_deliveries(inbox_dir):
    return sorted(path.read_text() for path in Path(inbox_dir).glob("*"))


def test_producer_sends_each_new_log_once_and_records_failures(spark, tmp_path):
    logs = tmp_path / "logs"
    progress = tmp_path / "progress"
    inbox = tmp_path / "inbox"

    def sender(records):
        products = [json.loads(record["payload"])["product_id"] for record in records]
        for product in products:
            record_delivery(inbox, product)
        return [index for index, product in enumerate(products) if product == "refused"]

    def run_producer():
        options = {
            "policy": RetryPolicy(first_wait=0.001),
            "run": RunConfig(once=True, from_latest=True),
        }
        ingest.start_producer(
            spark, str(logs), sender, str(progress), **options
        ).awaitTermination()

    write_file(logs / "a" / "1.csv", HEADER + "t,history,1\n")
    run_producer()
    write_file(logs / "a" / "2.csv", HEADER + "t,first,1\nt,refused,2\nt,wide,3,4\n")
    run_producer()
    delete_last_commit(progress)
    write_file(logs / "b" / "2.csv", "product_id\nsecond")
    run_producer()

    assert read_recorded_deliveries(inbox) == ["first", *["refused"] * 5, "second"]
    assert collect_tuples(
        ingest.read_deliveries(spark, str(progress)).where("NOT delivered"), "attempts"
    ) == [(5,)]
    assert collect_tuples(
        ingest.read_quarantine(spark, str(progress)), "line", "reason"
    ) == [("t,wide,3,4", "surplus_fields")]


def test_task_retry_after_send_writes_one_status_per_record(spark, tmp_path):
    logs = tmp_path / "logs"
    progress = str(tmp_path / "progress")
    inbox = tmp_path / "inbox"

    def sender(records):
        for record in records:
            record_delivery(inbox, record["routing_key"])
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    write_file(logs / "a" / "1.csv", HEADER + "t,P,1\nt,P,2\n")
    ingest.start_producer(
        spark, str(logs), sender, progress, run=ONCE
    ).awaitTermination()
    keys = [
        key
        for (key,) in collect_tuples(
            ingest.read_deliveries(spark, progress), "routing_key"
        )
    ]
    assert len(set(keys)) == 2
    assert read_recorded_deliveries(inbox) == sorted(keys * 2)


def test_typed_archive_appends_by_event_hour_and_is_idempotent_on_replay(
    spark, tmp_path
):
    logs = tmp_path / "logs"
    archive = str(tmp_path / "archive")
    progress = tmp_path / "progress"
    start_archiver = partial(
        ingest.start_csv_archiver, spark, str(logs), archive, str(progress), run=ONCE
    )
    write_file(
        logs / "a" / "1.csv",
        HEADER + "2024-03-10 02:59:59,P,1\n" * 2 + "noon,P,2\nt,P,3,4\n",
    )
    start_archiver().awaitTermination()
    delete_last_commit(progress)
    write_file(
        logs / "a" / "2.csv",
        "thickness,timestamp\n5,2024-03-10 02:00:00\n6,2024-03-10 03:00:00\n",
    )
    start_archiver().awaitTermination()

    assert sorted(
        collect_tuples(read_typed_archive(spark, archive), "event_hour", "thickness")
    ) == [
        ("2024/03/10/02", 1.0),
        ("2024/03/10/02", 1.0),
        ("2024/03/10/02", 5.0),
        ("2024/03/10/03", 6.0),
    ]
    quarantined = ingest.read_quarantine(spark, str(progress))
    assert sorted(collect_tuples(quarantined, "reason")) == [
        ("bad_time",),
        ("surplus_fields",),
    ]


def test_raw_archive_stores_payload_bytes_exactly_once(spark, tmp_path):
    source = tmp_path / "source"
    archive = str(tmp_path / "archive")
    progress = tmp_path / "progress"
    # Synthetic payloads, deliberately malformed.
    for second, payload in (
        (0, b"\xef\xbb\xbf{}\r\n\n\xff\xb5\n"),
        (3599, b"{}\n{}"),
        (3600, b" \x00"),
    ):
        add_parquet_file(
            source,
            [make_stream_record(make_reading(1, second, None)) | {"payload": payload}],
            schemas.STREAM_RECORDS,
        )
        records = stream_table(spark, str(source), schemas.STREAM_RECORDS)
        ingest.start_raw_archiver(
            records, archive, str(progress), run=ONCE
        ).awaitTermination()
        delete_last_commit(progress)

    def read_archived_lines(*hours):
        archived = read_archive(spark, archive, *hours).where("line_text != ''")
        return sorted(
            line
            for (line,) in collect_tuples(
                archived.selectExpr("cast(line_text AS binary)")
            )
        )

    assert read_archived_lines("2024/03/01/03", "2024/03/01/03") == [
        b"{}",
        b"{}",
        b"\xef\xbb\xbf{}\r",
        b"\xff\xb5",
    ]
    assert read_archived_lines("2024/03/01/04") == [b" \x00"]


def test_notifier_continues_after_failures_and_accounts_for_every_record(
    spark, tmp_path
):
    source, outbox_dir, progress, inbox = (
        tmp_path / name for name in ("source", "outbox", "progress", "inbox")
    )

    def sender(subject, body):
        if subject.endswith("down"):
            raise ConnectionError("no route")
        record_delivery(inbox, subject[-1])

    def run_notifier(sender, *envelopes):
        add_parquet_file(source, envelopes, schemas.ALERT_ENVELOPES)
        stream = stream_table(spark, str(source), schemas.ALERT_ENVELOPES)
        start_notifier(
            stream, str(outbox_dir), str(progress), sender, run=ONCE
        ).awaitTermination()

    alert_a, alert_b, failing_alert = (
        encode_record_data({"ProductId": product}) for product in ("A", "B", "down")
    )
    run_notifier(
        sender,
        make_envelope(1, 0, failing_alert, "not base64", alert_a, alert_a),
        make_envelope(2, 0),
    )
    delete_last_commit(progress)
    run_notifier(
        sender, make_envelope(3, 1, alert_b, encode_record_data({"UpperLimit": None}))
    )
    run_notifier(None, make_envelope(4, 2, alert_b))

    assert read_recorded_deliveries(inbox) == ["A", "A", "B"]
    outbox = Outbox(spark, str(outbox_dir))
    assert sorted(collect_tuples(outbox.accounts())) == [
        (1, 4, 1, 2, 1, 0),
        (2, 0, 0, 0, 0, 0),
        (3, 2, 1, 1, 0, 0),
        (4, 1, 0, 0, 0, 1),
    ]
    assert sorted(collect_tuples(outbox.skipped.read(), "error")) == [
        ("base64",),
        ("number",),
    ]


def test_pipeline_is_idempotent(spark, tmp_path):
    logs = tmp_path / "logs"
    output = str(tmp_path / "output")
    write_file(
        logs / "a" / "1.csv",
        HEADER
        + "".join(f"2024-03-01 12:00:00,P,{value}\n" for value in (49.5, 50, 50.5)),
    )
    assert run_csv_to_outbox(spark, str(logs), output).isEmpty()
    write_file(
        logs / "a" / "2.csv",
        HEADER + "2024-03-02 12:00:00,P,52\n2024-03-02 12:00:00,P,NA\n",
    )
    for _ in range(2):
        outbox = run_csv_to_outbox(spark, str(logs), output)
        assert collect_tuples(outbox, "row_num", "breach", "upper_text") == [
            (2, "above", "51.50")
        ]


def test_pipeline_recomputes_only_days_affected_by_late_log(
    spark, tmp_path, monkeypatch
):
    logs = tmp_path / "logs"
    output = str(tmp_path / "output")

    def write_log(filename, day, *values):
        write_file(
            logs / "a" / filename,
            HEADER
            + "".join(f"2024-03-{day:02d} 12:00:00,P,{value}\n" for value in values),
        )

    def run_pipeline(hour):
        outbox = run_csv_to_outbox(spark, str(logs), output, datetime(2024, 4, 1, hour))
        return sorted(
            (row.baseline_ref, row.upper_limit, row.message[-8:])
            for row in outbox.collect()
        )

    for day in (1, 11):
        write_log(f"{day}.csv", day, 49.5, 50, 50.5)
        write_log(f"{day + 3}.csv", day + 3, 60)
    assert run_pipeline(1) == [
        ("2024-03-04", 51.5, "10:00:00"),
        ("2024-03-14", 51.5, "10:00:00"),
    ]

    write_log("late.csv", 13, 50, 50)
    with monkeypatch.context() as patch:
        patch.setattr("sigmaloom.jobs.chain.render_messages", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_pipeline(2)
    assert run_pipeline(3) == [
        ("2024-03-04", 51.5, "10:00:00"),
        ("2024-03-14", 51.0607, "12:00:00"),
    ]


def test_late_log_that_widens_limits_retracts_only_alert_of_day(spark, tmp_path):
    logs = tmp_path / "logs"
    output = str(tmp_path / "output")
    readings = [("01", 49.9), ("01", 50.1), ("02", 51)]
    write_file(
        logs / "a" / "1.csv",
        HEADER
        + "".join(f"2024-03-{day} 12:00:00,P,{value}\n" for day, value in readings),
    )
    assert run_csv_to_outbox(spark, str(logs), output).count() == 1
    write_file(
        logs / "a" / "late.csv",
        HEADER + "2024-03-01 13:00:00,P,47\n2024-03-01 13:00:00,P,53\n",
    )
    assert (
        run_csv_to_outbox(spark, str(logs), output).count()
        == read_alerts(spark, f"{output}/alerts").count()
        == 0
    )
