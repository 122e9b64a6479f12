"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = """score margin accepted n_words n_tokens n_lines kept kinds fingerprint epoch sections row words line place
    document origin plan value tiles _document _kept _edits _origin _plan _lot _salt _digest _earlier a.b c`d""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", rows)


def make_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and only the operator's documented outputs are overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == set(
        overwritten_columns
    )


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    rows = sorted(df.select("doc_id", *columns).collect())
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi ru se na lo pe"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
