"""Batch alert detection on stored readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigmaloom.operators.detection import detect
from sigmaloom.operators.prepare import prepare_readings
from sigmaloom.settings import PRODUCT_CHART, Chart
from sigmaloom.sources.alert_files import write_alerts


def replay_alerts(
    readings: DataFrame,
    limits: DataFrame,
    alerts_dir: str,
    chart: Chart = PRODUCT_CHART,
    keep: Sequence[str] = (),
) -> None:
    """Run detection on stored typed readings and overwrite their days' alerts as JSON Lines with the `keep` columns."""
    prepared = prepare_readings(readings, require=chart.keys)
    input_df = prepared.select(
        *(name for name in prepared.columns if name in (*chart.columns, *keep))
    )
    write_alerts(
        detect(input_df, limits, chart),
        input_df.select("date_key").distinct(),
        alerts_dir,
        keep,
    )
