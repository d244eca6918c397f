"""Alert thresholds and status message formatting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status message templates.
METRIC_LINE = "Metric at time %d: %s"
FORECAST_LINE = "Next timestamp aggregate metric prediction: %s"
OK_LINE = "Forecast does not exceed threshold for alert!"
ALERT_LINE = "Forecast exceeds acceptable threshold - Alert Sent!"


@dataclass(frozen=True)
class Band:
    """The inclusive range of safe values for a robot's total."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(f"the band from {self.low} to {self.high} is empty")

    def widened(self, margin: float) -> Band:
        """Return a copy of this band widened by ``margin`` on each side."""
        return Band(self.low - margin, self.high + margin)

    def excludes(self, value: Column) -> Column:
        """Return whether a value is outside the band: true for NaN, false for null."""
        return value.isNotNull() & ~value.between(self.low, self.high)

    def excess(self, value: Column) -> Column:
        """Return the signed distance to the nearest bound: positive outside the band, negative inside."""
        return F.greatest(self.low - value, value - self.high)

    def status(self, forecast: Column) -> Column:
        """Return ``warmup`` for a null forecast, ``ok`` inside the band and ``alert`` otherwise."""
        return (
            F.when(forecast.isNull(), "warmup")
            .when(self.excludes(forecast), "alert")
            .otherwise("ok")
        )


SAFE_BAND = Band(-200.0, 450.0)


def two_decimals(value: Column) -> Column:
    """Format a value to two decimal places, or as ``null``, ``NaN``, ``Infinity`` or ``-Infinity``."""
    normalized = F.when(F.abs(value) < 0.005, 0.0).otherwise(value)
    return F.when(value.isNull(), "null").otherwise(F.format_string("%.2f", normalized))


def status_message(
    seq: Column, metric: Column, forecast: Column, band: Band = SAFE_BAND
) -> Column:
    """Build a record's status message: its metric and, after warm-up, the forecast and alert status."""
    has_forecast = forecast.isNotNull()
    return F.concat_ws(
        "\n",
        F.format_string(METRIC_LINE, seq, two_decimals(metric)),
        F.when(has_forecast, F.format_string(FORECAST_LINE, two_decimals(forecast))),
        F.when(band.excludes(forecast), ALERT_LINE).when(has_forecast, OK_LINE),
    )


def whole_number(value: Column) -> Column:
    """Cast a value to long, truncating toward zero. Return null if it is not finite or overflows 64 bits."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("long"))
