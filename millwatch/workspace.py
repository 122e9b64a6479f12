"""Utilities for materializing intermediate results that survive executor loss, and for tuning parallelism."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millwatch.session import temporary_defaults
from millwatch.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
TINY_BYTES = 2 * 1024 * 1024

# Without this a cached shuffle keeps all its partitions, and a small batch is written as thousands of files.
_CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Fits a million distinct hashes per row group; beyond that, Parquet falls back to non-dictionary encoding. Dictionary
# indices are already bit-packed, so a higher compression level would gain little.
_LARGE_DICTIONARY_OPTIONS = {
    "parquet.enable.dictionary": True,
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
    "parquet.compression.codec.zstd.level": 1,
}
# Parquet's legacy list format does not wrap each element in its own group, so it is faster to write.
_PARQUET_LEGACY_FORMAT_KEY = "spark.sql.parquet.writeLegacyFormat"
_MAX_CONCURRENT_STEPS = 6
_SHARED_FOLDER_LOCK = threading.Lock()

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or _get_process_temp_folder().name)
    return sc.getCheckpointDir()


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="millwatch-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing a result that is read several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame,
    path: str | None = None,
    *,
    compact: bool = False,
    word_lists: bool = False,
) -> DataFrame:
    """Write ``rows`` as a Parquet table, in the shared folder by default, and read it back.

    Unlike a checkpoint, the table has a known size and supports column pruning. Upstream shuffle files are released
    immediately, so a pipeline only needs enough disk for its largest step. ``compact`` selects zstd compression.
    ``word_lists`` enables dictionary encoding, which suits tables that are mostly arrays of repeated values.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark, "table")
    original_conf = {
        key: spark.conf.get(key, None)
        for key in [_SHUFFLE_CLEANUP_KEY, *[_PARQUET_LEGACY_FORMAT_KEY] * word_lists]
    }
    for key, value in original_conf.items():
        spark.conf.set(key, value or "true")
    try:
        # Other tables are mostly distinct hashes, for which dictionary encoding is expensive and saves little space.
        encoding_options = (
            _LARGE_DICTIONARY_OPTIONS
            if word_lists
            else {"parquet.enable.dictionary": False}
        )
        rows.write.options(**encoding_options).parquet(
            path, compression="zstd" if compact else None
        )
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(
    spark: SparkSession, *, compact: bool = False, word_lists: bool = False
) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    folder = new_folder(spark, "scratch")
    try:
        yield lambda rows: stored(
            rows,
            f"{folder}/{uuid.uuid4().hex[:12]}",
            compact=compact,
            word_lists=word_lists,
        )
    finally:
        Location(spark, folder).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so Spark can recompute lost partitions."""
    with temporary_defaults(rows.sparkSession, _CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, this is its total file size."""
    statistics = rows._jdf.queryExecution().optimizedPlan().stats()
    try:
        return int(str(statistics.sizeInBytes()))
    except ValueError:
        # Joins multiply estimates, so a long chain of them can exceed Python's digit limit for int conversion.
        return sys.maxsize


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a table of at most ``TINY_BYTES`` to one partition, so Spark can group and sort it without a shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) <= TINY_BYTES else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str, at_most: int | None = None) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work that adaptive execution would coalesce into too few tasks."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartition(min(num_partitions, at_most or num_partitions), *keys)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently, so the short final stages of one do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
