"""Render alerts as notification messages and send them."""

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from sigmaloom.functions.numbers import format_fixed_point
from sigmaloom.functions.times import format_timestamp, utc_to_plant_time
from sigmaloom.operators.delivery import RetryPolicy, deliver_records

# Takes a subject and a body, and raises an error if it cannot publish them.
MessageSender = Callable[[str, str], object]

# Recipients' mail filters depend on these two strings, Japanese for "unknown" and "[anomaly alert] product id".
UNKNOWN = "不明"
SUBJECT_PREFIX = "【異常検知アラート】製品ID: "

_BODY_TEMPLATE = """
{anomaly_type} alert for product {product_id}

The value {value_text} is {breach_detail}.

Measured at:  {target_text}
Limits:       {lower_text} to {upper_text}
Limits dated: {baseline_ref}
Sent at:      {sent_text}
"""


@dataclass(frozen=True)
class MessageTemplates:
    """Message templates whose `{placeholders}` refer to alert columns or columns added by `render_messages`."""

    subject: str = SUBJECT_PREFIX + "{product_id}"
    body: str = _BODY_TEMPLATE
    above: str = "above the upper limit {upper_text}"
    below: str = "below the lower limit {lower_text}"
    within: str = "within its limits, but was flagged"


DEFAULT_TEMPLATES = MessageTemplates()


def render_messages(
    alerts: DataFrame,
    sent_utc: Column,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
    missing_number: float | None = 0.0,
) -> DataFrame:
    """Add `subject`, `message`, the `breach` direction and the formatted values used in the message.

    Null strings are filled with `UNKNOWN`. Null numbers are filled with `missing_number`; if that is None, they
    stay null and render as `UNKNOWN`. The alert time comes from `target_text` if that column exists, otherwise from
    `target_time`.
    """
    if "target_text" not in alerts.columns:
        alerts = alerts.withColumn("target_text", format_timestamp(col("target_time")))
    filled_alerts = alerts.fillna(
        UNKNOWN, ["anomaly_type", "target_text", "baseline_ref", "product_id"]
    )
    if missing_number is not None:
        filled_alerts = filled_alerts.fillna(
            missing_number, ["measured_value", "upper_limit", "lower_limit"]
        )

    value = col("measured_value")
    upper = col("upper_limit")
    lower = col("lower_limit")
    template_columns = {
        "breach": when(value > upper, "above")
        .when(value < lower, "below")
        .otherwise("within"),
        "value_text": _format_number(value),
        "upper_text": _format_number(upper),
        "lower_text": _format_number(lower),
        "sent_text": format_timestamp(utc_to_plant_time(sent_utc)),
    }
    breach_detail = (
        when(col("breach") == "above", _fill(templates.above))
        .when(col("breach") == "below", _fill(templates.below))
        .otherwise(_fill(templates.within))
    )
    return (
        filled_alerts.withColumns(template_columns)
        .withColumn("breach_detail", breach_detail)
        .withColumns(
            {
                "subject": _fill(templates.subject),
                "message": _fill(templates.body.strip()),
            }
        )
    )


def _format_number(number: Column) -> Column:
    return coalesce(format_fixed_point(number, 2), lit(UNKNOWN))


def _fill(template: str) -> Column:
    parts = []
    for literal_text, column_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column_name:
            parts.append(col(column_name).cast("string"))
    return concat_ws("", *parts)


def send_messages(messages: DataFrame, sender: MessageSender | None) -> DataFrame:
    """Send each message without retries and add `status` and `send_error`. Evaluate the result only once.

    The status is `sent` or `failed`. If `sender` is None, nothing is sent and the status is `unsent`.
    """
    if sender is None:
        return messages.withColumns(
            {"status": lit("unsent"), "send_error": lit(None).cast("string")}
        )

    def send_message(chunk: list[dict[str, Any]]) -> None:
        sender(chunk[0]["subject"], chunk[0]["message"])

    outcomes = deliver_records(
        messages,
        send_message,
        RetryPolicy(chunk_size=1, attempts=1),
        ("subject", "message"),
    )
    status = when(col("delivered"), "sent").otherwise("failed")
    return outcomes.select(*messages.columns, status.alias("status"), "send_error")
