"""Spark runtime helpers: shared scratch space, reliable checkpoints, size-checked broadcasts and task serialization."""

import ctypes
import math
import sys
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import SparkFiles, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_BROADCAST_BYTES = 64 << 20

_PARTITION_BYTES = 64 << 20
_PARTITIONS_PER_BULK = 16
# A partition is skewed if its row count exceeds this multiple of the mean.
_MAX_SKEW = 1.5
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHANGING_SETTINGS = threading.Lock()

# Performance tuning only; none of these affects results. STARTUP_SETTINGS cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_streaming_defaults(spark: SparkSession) -> None:
    """Apply any ``STREAMING_DEFAULTS`` not already set. Existing checkpoints keep their state store provider."""
    for key, value in STREAMING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one with ``STARTUP_SETTINGS`` and ``STREAMING_DEFAULTS``."""
    if spark := SparkSession.getActiveSession():
        return spark
    spark = (
        SparkSession.builder.appName("sensorcast")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_streaming_defaults(spark)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured in ``spark.checkpoint.dir`` or on the SparkContext.

    It is required except in local mode, which falls back to the session's working directory under
    ``spark.local.dir``. Spark removes that directory when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = f"file:{SparkFiles.getRootDirectory()}/sensorcast-shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist to disk. Unlike ``materialize``, this preserves partitioning; lost blocks are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def partition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that downstream joins and aggregations share a single shuffle.

    If a hot key would skew a partition, return ``rows`` unchanged so partial aggregation can run before the shuffle.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_counts = rows.groupBy(pmod(F.hash(*keys), lit(n_partitions))).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return (
        rows
        if total_rows and max_rows > _MAX_SKEW * total_rows / n_partitions
        else rows.repartition(*keys)
    )


def repartition_for_parallelism(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data that adaptive query execution would coalesce into too few tasks.

    The keys are hashed explicitly because Spark optimizes away a repartition on columns the data is already grouped by.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(n_cores, n_partitions), xxhash64(lit(0), *keys))


def repartition_for_large_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a small multiple of the core count, for work that is more efficient on large batches."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_per_core = max(n_partitions // (n_cores * _PARTITIONS_PER_BULK), 1)
    return rows.repartition(n_cores * tasks_per_core, xxhash64(lit(0), *keys))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_byte_size(rows: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the in-memory size of ``rows``.

    Supports string, binary and fixed-width columns, and arrays of fixed-width values.
    """
    string_sizes = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        16 + 8 * array_size(name).cast("long")
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return zeroifnull(
        F.sum(
            sum(
                map(zeroifnull, string_sizes + array_sizes),
                lit(32 + 16 * len(rows.columns)).cast("long"),
            )
        )
    )


def fits_broadcast(size: int) -> bool:
    return size <= MAX_BROADCAST_BYTES


class MaterializedRows(NamedTuple):
    """A checkpointed DataFrame with its row count and an upper bound on its in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def lookup(self) -> DataFrame:
        """Return the rows with a broadcast hint if small; otherwise the join shuffles and Spark handles any skew."""
        return broadcast(self.rows) if fits_broadcast(self.n_bytes) else self.rows


def materialize_with_stats(
    rows: DataFrame, partition_bytes: int = _PARTITION_BYTES
) -> MaterializedRows:
    """Checkpoint ``rows``, compute their count and size, and coalesce small partitions up to ``partition_bytes``.

    Shuffle files upstream of a checkpoint are never read again, so shuffle file cleanup is enabled for the write.
    Spark captures that setting when a DataFrame is created.
    """
    conf = rows.sparkSession.conf
    with _CHANGING_SETTINGS:
        previous_value = conf.get(_DROP_SHUFFLE_FILES)
        conf.set(_DROP_SHUFFLE_FILES, "true")
        try:
            rows = rows.select("*")
        finally:
            conf.set(_DROP_SHUFFLE_FILES, previous_value)
    rows = materialize(rows)
    n_rows, n_bytes = rows.agg(count("*"), estimate_byte_size(rows)).first()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return MaterializedRows(
        rows.coalesce(max(n_cores, math.ceil(n_bytes / partition_bytes))),
        n_rows,
        n_bytes,
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their estimated size is within ``MAX_BROADCAST_BYTES``."""
    return materialize_with_stats(rows).lookup


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_arrow_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of Arrow or NumPy columns.

    Several copies of each batch are held off-heap, so the session's Arrow batch size limit is lowered if unset.
    """
    register_pickle_by_value()
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES, "4m")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), names=column_names)
            for columns in func(batches)
        )
        release_memory()

    return rows.mapInArrow(process_batches, schema)
