"""DataFrame helpers shared by the operators: batched text processing, and filtering and deduplication by id."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from sensorcast.llm.arrays import sizes_to_offsets
from sensorcast.runtime import (
    MaterializedRows,
    map_arrow_batches,
    materialize,
    materialize_with_stats,
)

BATCH_BYTES = 1 << 20


def _join_on_ids(
    df: DataFrame, ids: MaterializedRows, id_column: str, how: str
) -> DataFrame:
    id_lookup = ids.lookup.toDF("listed")
    return df.join(id_lookup, col(id_column) == id_lookup["listed"], how)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the single-column ``ids``. Documents are shuffled only if ``ids`` is large."""
    return _join_on_ids(docs, materialize_with_stats(ids), "doc_id", "left_anti")


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the first when ordered by JSON representation.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids = (
        df.select(id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .select(id_column)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize_with_stats(duplicate_ids)
    duplicate_rows = _join_on_ids(df, duplicate_ids, id_column, "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = (
        duplicate_rows.groupBy(f"row.{id_column}")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return _join_on_ids(df, duplicate_ids, id_column, "left_anti").union(
        materialize(deduplicated)
    )


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into chunks of about ``max_bytes`` of ``text``, counting ``row_bytes`` of overhead per row."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + row_bytes
        )
        n_chunks = max(round(offsets[-1] / max_bytes), 1)
        for start, end in pairwise(
            np.unique(
                np.searchsorted(offsets, np.linspace(0, offsets[-1], n_chunks + 1))
            )
        ):
            yield batch[start:end]


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    output_schema: str,
    carry: Column | str = "doc_id",
    text: str = "text",
    max_bytes: int = BATCH_BYTES,
    row_bytes: int = 16,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts, returning each row's ``carry`` column and ``output_schema`` columns."""
    texts = docs.select(carry, sanitize_text(text))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, max_bytes, row_bytes):
            yield [batch[0], *batch_fn(batch["text"])]

    return map_arrow_batches(
        texts,
        process_batches,
        StructType([texts.schema[0], *StructType.fromDDL(output_schema)]),
    )
