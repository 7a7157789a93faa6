"""Domain constants and default thresholds."""

import math
import re
from dataclasses import dataclass

# Default key columns that identify a time series.
CITY_KEY = ("city",)

# Only files with this extension are treated as sensor logs.
LOG_SUFFIX = ".csv"

# Maps metric names in device logs to warehouse column names.
LOG_VALUE_TYPE_TO_METRIC = {
    "temperature": "temperature",
    "humidity": "humidity",
    "P2": "pm2_5",
    "P1": "pm10",
}
METRICS = tuple(LOG_VALUE_TYPE_TO_METRIC.values())

# Physically plausible range for each metric (inclusive).
VALID_RANGES = {
    "temperature": (10, 50),
    "humidity": (0, 100),
    "pm2_5": (0, math.inf),
    "pm10": (0, math.inf),
}

# The `source` label of each feed.
HISTORY_SOURCE = "csv_history"
GAP_FILL_SOURCE = "visual_crossing"
LIVE_SOURCE = "api"

# Maximum number of days to interpolate per gap in the history; the remaining days are forward-filled.
INTERPOLATION_LIMIT = 3

# Validation: minimum series length, training split fraction, MAE improvement required to replace
# the production model, and the quality gate's window and threshold for the winner's recent MAE.
MIN_DAYS = 50
TRAIN_FRACTION = 0.8
MIN_GAIN = 0.05
RECENT_MAE_DAYS = 3
MAX_RECENT_MAE = 2.0

# Forecasting: seasonal period and horizon in days, and the label on stored forecasts.
SEASONAL_PERIOD = 7
FORECAST_HORIZON = 3
FORECAST_LABEL = "production_rolled"

# Dashboard: rows of history in the chart and in the preview.
HISTORY_ROWS = 90
PREVIEW_ROWS = 10

# Differences up to NOISE_TOLERANCE and sums of squares below MIN_VARIANCE are treated as floating-point error.
NOISE_TOLERANCE = 1e-9
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Model:
    """Configuration for a named model: target column ``value``, series ``keys`` and quality gate ``max_mae``.

    Without keys, all readings are pooled into one series.
    """

    name: str = "city_temperature"
    keys: tuple[str, ...] = CITY_KEY
    value: str = "temperature"
    max_mae: float = MAX_RECENT_MAE

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", self.name, re.ASCII):
            raise ValueError(
                f"A model's name is made of letters, digits, _ and -, unlike {self.name!r}."
            )
        if self.is_default and (tuple(self.keys), self.value) != (
            Model.keys,
            Model.value,
        ):
            raise ValueError(
                "A model of other keys or another value needs a name of its own."
            )

    @property
    def is_default(self) -> bool:
        return self.name == Model.name

    @property
    def definition(self) -> str:
        return "-per-".join([self.value, *self.keys])


CITY_TEMPERATURE = Model()
NETWORK_TEMPERATURE = Model("network_temperature", keys=())
CITY_HUMIDITY = Model("city_humidity", value="humidity", max_mae=5.0)

# Name of the single pooled series used when a model has no keys.
POOLED_SERIES_NAME = "all"
