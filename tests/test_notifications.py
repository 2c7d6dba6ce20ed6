from datetime import datetime

from sigmaloom import schemas
from sigmaloom.functions.times import timestamp_literal
from sigmaloom.operators.notifications import MessageTemplates, render_messages
from sigmaloom.sources.envelopes import (
    decode_alerts,
    decode_for_messages,
    explode_envelopes,
)
from tests.support import encode_record_data, make_envelope, frame, collect_tuples

ALERT = {
    "AnomalyType": "Provisional",
    "TargetTime": "2026-02-17 12:00:03",
    "MeasuredValue": 52,
    "UpperLimit": 51.5,
    "LowerLimit": 48.5,
    "BaselineRef": "2026-02-17",
    "ProductId": "P1",
}


def make_envelope_records(spark, *payloads):
    return explode_envelopes(
        frame(spark, [make_envelope(1, 0, *payloads)], schemas.ALERT_ENVELOPES)
    )


def render_alert_messages(spark, *alerts, wording=MessageTemplates()):
    decoded = decode_for_messages(
        make_envelope_records(spark, *map(encode_record_data, alerts))
    )
    return render_messages(
        decoded, timestamp_literal(datetime(2026, 2, 17, 3, 1, 0, 999)), wording
    )


def test_each_decoding_stage_reports_its_own_error(spark):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        None,
        "%%%%",
        "e30",
        "e3 0=",
        "e===",
        encode_record_data(b"\xff"),
        encode_record_data(b"[1]"),
        encode_record_data(b'{"a"'),
        "",
    ]
    decoded = decode_alerts(
        make_envelope_records(spark, *malformed, encode_record_data(ALERT))
    )
    errors = ["missing", *["base64"] * 4, "utf8", *["json"] * 3]
    assert collect_tuples(decoded, "record_no", "error", *schemas.ALERT_COLUMNS) == [
        *(
            (record_no, error, *[None] * 7)
            for record_no, error in enumerate(errors, start=1)
        ),
        (
            10,
            None,
            "Provisional",
            datetime(2026, 2, 17, 12, 0, 3),
            52.0,
            51.5,
            48.5,
            "2026-02-17",
            "P1",
        ),
    ]


def test_nested_nulls_in_envelope_are_reported_as_missing(spark):
    record_arrays = [None, [], [None, {"kinesis": None}]]
    envelopes = frame(
        spark,
        [make_envelope(1, 0) | {"records": records} for records in record_arrays],
        schemas.ALERT_ENVELOPES,
    )
    assert collect_tuples(
        decode_alerts(explode_envelopes(envelopes)), "record_no", "error"
    ) == [(1, "missing"), (2, "missing")]


def test_schema_mismatches_decode_to_null_without_error(spark):
    invalid_alert = {
        "ProductId": 7,
        "TargetTime": "2026/02/17",
        "MeasuredValue": "5",
        "UpperLimit": True,
        "anomalytype": "x",
    }
    assert collect_tuples(
        decode_alerts(make_envelope_records(spark, encode_record_data(invalid_alert))),
        "error",
        *schemas.ALERT_COLUMNS
    ) == [(None,) * 8]


def test_messages_classify_breach_and_format_two_decimals(spark):
    cases = [
        (ALERT, ("above", "52.00", "51.50", "48.50")),
        (
            {"MeasuredValue": 48.75, "UpperLimit": 50.6708, "LowerLimit": 49.3292},
            ("below", "48.75", "50.67", "49.33"),
        ),
        (
            {"MeasuredValue": 48.75, "UpperLimit": 49.33},
            ("within", "48.75", "49.33", "0.00"),
        ),
        (
            {"MeasuredValue": 2.675, "UpperLimit": 0.125, "LowerLimit": 1234.5},
            ("above", "2.67", "0.12", "1234.50"),
        ),
        ({}, ("within", "0.00", "0.00", "0.00")),
    ]
    messages = render_alert_messages(spark, *(alert for alert, _ in cases))
    assert collect_tuples(
        messages, "breach", "value_text", "upper_text", "lower_text"
    ) == [expected for _, expected in cases]


def test_missing_text_defaults_to_unknown_and_send_time_uses_plant_timezone(spark):
    (message,) = render_alert_messages(
        spark, {"ProductId": None, "BaselineRef": 7, "TargetTime": "about noon"}
    ).collect()
    assert message.subject == "【異常検知アラート】製品ID: 不明"
    assert (message.anomaly_type, message.baseline_ref, message.target_text) == (
        "不明",
        "7",
        "about noon",
    )
    assert message.message.endswith("2026-02-17 12:01:00")


def test_present_but_invalid_numeric_field_is_an_error(spark):
    alerts = [ALERT | {"LowerLimit": value} for value in (None, "48.5", [1], False)]
    assert (
        collect_tuples(render_alert_messages(spark, *alerts), "error")
        == [("number",)] * 4
    )


def test_message_templates_can_be_overridden(spark):
    templates = MessageTemplates(
        subject="#{record_no} {{{product_id}}}",
        body=" {breach_detail} ",
        above="> {upper_text}",
    )
    assert collect_tuples(
        render_alert_messages(spark, ALERT, wording=templates), "subject", "message"
    ) == [("#1 {P1}", "> 51.50")]
