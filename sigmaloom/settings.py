"""Parameters shared by the control limit calculation and the detector."""

from dataclasses import dataclass

# Gauge clocks and day boundaries use the plant's local time.
PLANT_UTC_OFFSET_HOURS = 9

# A value must cross a threshold by more than this, so that floating-point noise never raises an alert.
TOLERANCE = 1e-9

# An event time more than this far ahead of the arrival time indicates an incorrect clock.
MAX_CLOCK_SKEW_SECONDS = 60

# The chi-squared quantile (two degrees of freedom) with the same tail probability as three sigma.
THREE_SIGMA_CHI_SQUARED = 11.829


@dataclass(frozen=True)
class Chart:
    """Control chart configuration: input columns and control limit parameters.

    Attributes:
        keys: Columns that identify a process. Each process has its own limits and one series per day.
        value: The monitored column.
        time: The timezone-naive event time column.
        tiebreak: Columns that break ties between rows with the same event time.
        lookback_hours: Length of the baseline window used to compute the limits.
        sigmas: Half-width of the limits, in standard errors.
        subgroup_size: Number of consecutive readings whose mean is tested.
        sigma_floor: Fallback for a standard deviation that is zero or undefined.
        decimals: Number of decimal places in published limits.
    """

    keys: tuple[str, ...] = ("product_id",)
    value: str = "thickness"
    time: str = "event_time"
    tiebreak: tuple[str, ...] = ("seq_no",)
    lookback_hours: int = 72
    sigmas: float = 3.0
    subgroup_size: int = 5
    sigma_floor: float = 1e-6
    decimals: int = 4

    def __post_init__(self) -> None:
        for name in ("lookback_hours", "sigmas", "subgroup_size", "sigma_floor"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")

    @property
    def series_keys(self) -> list[str]:
        """Columns that identify a series: one process on one day."""
        return [*self.keys, "date_key"]

    @property
    def order(self) -> list[str]:
        """Sort columns for the rows of a series."""
        return [self.time, *self.tiebreak]

    @property
    def columns(self) -> list[str]:
        """Columns the chart requires from a prepared reading."""
        return list(dict.fromkeys([*self.series_keys, *self.order, self.value]))


PRODUCT_CHART = Chart()
MACHINE_CHART = Chart(keys=("product_id", "machine_id"))
