"""Alert reports: rates, machine rankings, sessions, and accuracy against inspections.

`classified_readings` is the output of `judge`, and `alerts` is the output of `detect`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from sigmaloom.functions.numbers import outside
from sigmaloom.functions.times import seconds_between
from sigmaloom.operators.components import connected_components
from sigmaloom.operators.detection import (
    CONFIRMED,
    NORMAL,
    PROVISIONAL,
    alert_counts,
    closes_subgroup,
)
from sigmaloom.operators.prepare import filter_not_null
from sigmaloom.operators.series import Series, running_min
from sigmaloom.operators.skew import lookup
from sigmaloom.operators.spans import with_span_totals, sessionize
from sigmaloom.session import checkpoint
from sigmaloom.settings import PRODUCT_CHART, Chart

TOTAL_LABEL = "ALL"


def compute_alert_rates(classified_readings: DataFrame) -> DataFrame:
    """Compute reading counts and alert rates by day and product, with subtotals for each and a grand total."""
    count_columns = ("judged_count", "provisional_count", "confirmed_count")
    grouping_levels = array(*map(lit, ("day_product", "day", "product", "all")))
    return (
        classified_readings.groupBy("date_key", "product_id")
        .agg(count("*").alias("judged_count"), *alert_counts())
        .cube("date_key", "product_id")
        .agg(
            grouping_levels[grouping_id()].alias("level"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .fillna(TOTAL_LABEL, ["date_key", "product_id"])
        .select("level", "date_key", "product_id", *count_columns)
        .withColumn(
            "alert_rate", expr("(provisional_count + confirmed_count) / judged_count")
        )
    )


def find_unreported_spikes(
    classified_readings: DataFrame, chart: Chart = PRODUCT_CHART
) -> DataFrame:
    """Find readings outside the individual limits that raised no alert because they closed an in-control subgroup."""
    is_spike = outside(col(chart.value), col("lcl_i_d"), col("ucl_i_d"))
    return classified_readings.where(
        closes_subgroup(chart.subgroup_size)
        & (col("anomaly_type") == NORMAL)
        & is_spike
    ).select(
        *chart.tiebreak,
        *chart.keys,
        chart.time,
        chart.value,
        col("moving_avg").alias("subgroup_mean"),
        col("ucl_i_d").alias("upper_limit"),
        col("lcl_i_d").alias("lower_limit"),
    )


def rank_machines_by_alerts(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` machines by alert count, with their `share` of daily alerts and `top_product`."""
    machine_counts = checkpoint(
        filter_not_null(alerts, "machine_id")
        .groupBy("date_key", "machine_id", "product_id")
        .agg(count("*").alias("alerts"))
        .groupBy("date_key", "machine_id")
        .agg(
            F.sum("alerts").alias("alert_count"),
            min_by("product_id", struct(-col("alerts"), "product_id")).alias(
                "top_product"
            ),
        )
    )
    daily_totals = machine_counts.groupBy("date_key").agg(
        F.sum("alert_count").alias("day_count")
    )
    rank_window = Window.partitionBy("date_key").orderBy(
        desc("alert_count"), "machine_id"
    )
    return (
        machine_counts.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(daily_totals, "date_key")
        .withColumn("share", col("alert_count") / col("day_count"))
        .select(
            "date_key", "place", "machine_id", "alert_count", "share", "top_product"
        )
    )


def sessionize_alerts(alerts: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Group each product's alerts into sessions, starting a new one after a gap of more than `gap_seconds`."""
    return (
        sessionize(
            _materialize_alerts(alerts),
            ["product_id"],
            "event_time",
            gap_seconds,
            "seq_no",
        )
        .groupBy("product_id", "burst")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *alert_counts(),
            count_distinct("machine_id").alias("machine_count"),
        )
        .drop("burst")
    )


def find_escalations(alerts: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Match each provisional alert to its product's next confirmed alert, or null if none follows `within_seconds`."""
    confirmed_alert = when(
        col("anomaly_type") == CONFIRMED, struct("event_time", "seq_no")
    )
    descending_series = Series.of(
        _materialize_alerts(alerts),
        ["product_id"],
        [desc("event_time"), desc("seq_no")],
    )
    lead_seconds = seconds_between(col("event_time"), col("next.event_time")).cast(
        "long"
    )
    return (
        descending_series.running(next=running_min(confirmed_alert))
        .rows.where(col("anomaly_type") == PROVISIONAL)
        .select(
            "seq_no",
            "product_id",
            col("event_time").alias("target_time"),
            when(lead_seconds <= within_seconds, col("next.seq_no")).alias(
                "confirmed_seq_no"
            ),
            when(lead_seconds <= within_seconds, lead_seconds).alias("lead_seconds"),
        )
    )


def assign_incidents(alerts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Assign incident ids: connected components of alerts that share a product or machine within `gap_seconds`.

    Linking each alert to the first alert of its product session and of its machine session gives the same
    components as linking all pairs, with only one distinct edge per pair of overlapping sessions.
    """
    link_keys = [
        struct(lit(name).alias("kind"), col(name).alias("id"))
        for name in ("product_id", "machine_id")
    ]
    keyed_alerts = _materialize_alerts(alerts).select(
        "seq_no", "product_id", "event_time", inline(array(*link_keys))
    )
    edges = checkpoint(
        sessionize(keyed_alerts, ["kind", "id"], "event_time", gap_seconds, "seq_no")
        .groupBy("seq_no", "product_id")
        .agg(F.min("burst").alias("source"), F.max("burst").alias("target"))
    )
    incident_alerts = lookup(
        edges, connected_components(edges).toDF("source", "incident_id"), ["source"]
    )
    incident_sizes = incident_alerts.groupBy("incident_id").agg(
        count("*").alias("alert_count"),
        count_distinct("product_id").alias("product_count"),
    )
    return lookup(incident_alerts, incident_sizes, ["incident_id"]).select(
        "seq_no", "incident_id", "alert_count", "product_count"
    )


def compare_with_inspections(points: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count each inspected roll's readings and alerts from `chart_points`, and compare with its inspection result."""
    roll_counts = with_span_totals(
        inspections,
        "inspection_id",
        points.withColumnRenamed("verdict", "anomaly_type"),
        ["machine_id", "product_id"],
        count("*").alias("reading_count"),
        *alert_counts(),
    )
    has_alerts = col("provisional_count") + col("confirmed_count") > 0
    outcome = (
        when(col("rejected"), when(has_alerts, "hit").otherwise("miss"))
        .when(~col("rejected"), when(has_alerts, "false_alarm").otherwise("quiet"))
        .otherwise("pending")
    )
    return roll_counts.select(
        "inspection_id",
        "reading_count",
        "provisional_count",
        "confirmed_count",
        outcome.alias("outcome"),
    )


def _materialize_alerts(alerts: DataFrame) -> DataFrame:
    """Checkpoint alerts for reports that read them twice, since the data is small but expensive to recompute."""
    return checkpoint(
        alerts.select(
            "seq_no", "product_id", "machine_id", "event_time", "anomaly_type"
        )
    )
