"""Replay an archived table through a streaming job to backfill its tables and state before it goes live."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery


def backfill(
    archive_df: DataFrame,
    order_col: Column,
    land: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay the archive in roughly equal batches, in ascending order of the numeric ``order_col``.

    ``land`` writes each batch to the job's source. ``start`` then restarts the job from its checkpoint, as a
    scheduler would, and the job runs to completion. Rows with equal ``order_col`` values go in the same batch.
    """
    sort_key = order_col.cast("double")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        archive_df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for low, high in pairwise([-math.inf, *(boundaries or []), math.inf]):
        land(archive_df.filter((sort_key > low) & (sort_key <= high)))
        start().awaitTermination()
