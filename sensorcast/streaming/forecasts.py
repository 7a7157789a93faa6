"""Keep production models in streaming state and issue forecasts whenever a city's day closes.

A day closes when a reading for a later day arrives for the same city. The state holds the model and the city's daily
sums (15 kB per year). The sums are replayed to rebuild the model state on a version change or a late reading, so
it always matches what a new stream would compute. Previously issued forecasts are never revised.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorcast.operators import rolling, series
from sensorcast.runtime import materialize, register_pickle_by_value
from sensorcast.settings import FORECAST_HORIZON
from sensorcast.sources.warehouse import StoredTable
from sensorcast.streaming.sinks import for_each_batch

# On the Python side, dates are days since 1970-01-01. Each day has two slots: 2 * day for midnight and 2 * day + 1
# for later readings, because only post-midnight readings on a model's last training day anchor gap interpolation.
_DAILY_SUMS_SCHEMA = (
    "city string, slots array<int>, totals array<double>, counts array<bigint>"
)
_STATE_SCHEMA = (
    "slots array<int>, totals array<double>, counts array<bigint>, "
    "version_no bigint, last_day int, anchor double, values array<double>, errors array<double>"
)
_OUTPUT_SCHEMA = "city string, version_no bigint, origin int, last_values array<double>, last_errors array<double>"
_ARROW_BATCHES_PER_SUM = 100


@dataclass
class _LiveModel:
    """State of a model version (0 means no model). Gaps after ``last_day`` are interpolated from ``anchor``."""

    version_no: int = 0
    last_day: int = 0
    anchor: float = 0.0
    values: list[float] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)

    @classmethod
    def as_registered(cls, row, totals: Counter, counts: Counter) -> "_LiveModel":
        values = row.last_values.tolist()
        intraday_slot = 2 * int(row.last_day) + 1
        anchor = (
            totals[intraday_slot] / counts[intraday_slot]
            if counts[intraday_slot]
            else values[0]
        )
        return cls(
            int(row.version_no),
            int(row.last_day),
            anchor,
            values,
            row.last_errors.tolist(),
        )

    def close_day(
        self, day: int, mean: float, ar_weights: np.ndarray, ma_weights: np.ndarray
    ) -> None:
        """Advance the model state through ``day``, linearly interpolating any missing days before it."""
        for value in np.linspace(self.anchor, mean, day - self.last_day + 1)[
            1:
        ].tolist():
            error = (
                value
                - ar_weights @ self.values[: len(ar_weights)]
                - ma_weights @ self.errors
            )
            self.values, self.errors = [value, *self.values][:-1], [
                float(error),
                *self.errors,
            ][:-1]
        self.last_day, self.anchor = day, mean


def _sum_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate readings before the shuffle, since a streaming aggregation cannot precede a stateful function."""
    while chunk := list(islice(batches, _ARROW_BATCHES_PER_SUM)):
        by_slot = pa.Table.from_batches(chunk).group_by(
            ["city", "slot"], use_threads=False
        )
        sums = by_slot.aggregate([("temperature", "sum"), ("temperature", "count")])
        by_city = sums.group_by("city", use_threads=False).aggregate(
            [(name, "list") for name in sums.column_names[1:]]
        )
        yield from by_city.rename_columns(
            ["city", "slots", "totals", "counts"]
        ).to_batches()


def _update_city_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a city's new sums into its state and emit the model state after each closed day."""
    slots, old_totals, old_counts, *model_fields = (
        state.get if state.exists else ([], [], [])
    )
    totals, counts = (
        Counter(dict(zip(slots, sums))) for sums in (old_totals, old_counts)
    )
    model = _LiveModel(*model_fields)
    has_late_data = False
    for frame in frames:
        for row in frame.itertuples():
            totals.update(dict(zip(row.slots.tolist(), row.totals.tolist())))
            counts.update(dict(zip(row.slots.tolist(), row.counts.tolist())))
            has_late_data |= row.slots.min() // 2 <= model.last_day
    if has_late_data or row.version_no != model.version_no:
        model = (
            _LiveModel.as_registered(row, totals, counts)
            if row.version_no
            else _LiveModel()
        )
    output_rows = []
    for day in sorted({slot // 2 for slot in counts})[:-1]:
        if model.version_no and day > model.last_day:
            mean = (totals[2 * day] + totals[2 * day + 1]) / (
                counts[2 * day] + counts[2 * day + 1]
            )
            model.close_day(day, mean, row.on_values, row.on_errors)
            output_rows.append(
                (*key, model.version_no, day, model.values, model.errors)
            )
    state.update(
        (
            list(counts),
            [totals[slot] for slot in counts],
            list(counts.values()),
            *astuple(model),
        )
    )
    if output_rows:
        yield pd.DataFrame(
            output_rows,
            columns=["city", "version_no", "origin", "last_values", "last_errors"],
        )


def start_forecast_stream(
    readings: DataFrame,
    models: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    steps: int = FORECAST_HORIZON,
) -> StreamingQuery:
    """Append ``steps`` forecasts per city for each day with readings that closes after its model's ``last_day``.

    ``models`` is read when the stream starts. After a restart, a newly promoted version replaces the previous
    version's state on the city's next reading and issues forecasts for the days that have none yet.
    """
    register_pickle_by_value()
    state_cols = "last_day", "last_values", "last_errors"
    models = materialize(
        rolling.with_lag_weights(models).select(
            "city", "version_no", "weights", *state_cols
        )
    )
    initial_states = (
        models.select("*", "weights.*")
        .withColumn("last_day", unix_date("last_day"))
        .drop("weights")
    )
    slot = 2 * unix_date("day") + (col("ts") > col("day").cast("timestamp_ntz")).cast(
        "int"
    )
    states = (
        series.observed(readings)
        .select("city", slot.alias("slot"), "temperature")
        .mapInArrow(_sum_by_day, _DAILY_SUMS_SCHEMA)
        .join(initial_states, "city", "left")
        .fillna({"version_no": _LiveModel.version_no})
        .groupBy("city")
        .applyInPandasWithState(
            _update_city_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        updated_models = batch.join(
            models.select("city", "version_no", "weights"), ["city", "version_no"]
        )
        forecasts = rolling.forecast(
            updated_models.withColumn("last_day", date_from_unix_date("origin")), steps
        )
        output = forecasts.withColumnsRenamed(
            {"last_day": "origin_day", "predicted": "predicted_temperature"}
        )
        table.append_absent(output, unit=["city", "origin_day"])

    return for_each_batch(states, write_batch, checkpoint, every)
