"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, posexplode, struct, xxhash64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return a composite key of document id and text hash. The key is never null and sorts by id, nulls first."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def explode_documents(
    docs: DataFrame, array_col: Column, position_alias: str, element_alias: str
) -> DataFrame:
    """Explode ``array_col`` with positions and a ``document`` key, computed once per document, not per element."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    return keyed_docs.select(
        "document", posexplode(array_col).alias(position_alias, element_alias)
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
