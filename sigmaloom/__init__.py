"""Statistical process control for production-line gauges, on Spark."""

from sigmaloom.operators.detection import detect, judge
from sigmaloom.operators.limits import control_limits, daily_limits, process_stats
from sigmaloom.operators.prepare import prepare_readings, prepare_series
from sigmaloom.session import build_session
from sigmaloom.settings import Chart

__all__ = [
    "Chart",
    "build_session",
    "control_limits",
    "daily_limits",
    "detect",
    "judge",
    "prepare_readings",
    "prepare_series",
    "process_stats",
]
