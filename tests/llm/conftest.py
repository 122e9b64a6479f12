"""Fixtures for inspecting the query plans and writes that an operator executes before it returns."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the physical plan of every Parquet table written during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return plans


@pytest.fixture
def table_sizes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the size in bytes of every Parquet table written during the test."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        sizes.append(
            sum(
                file.stat().st_size
                for file in Path(urlparse(path).path).glob("*.parquet")
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return sizes


@pytest.fixture
def exploded_rows(monkeypatch: pytest.MonkeyPatch) -> Counter[str]:
    """Count output rows per generator expression, such as ``explode``, across the test's Parquet writes."""
    row_counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_generated_rows(plan) -> None:
        if plan.nodeName() == "AdaptiveSparkPlan":
            count_generated_rows(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            count_generated_rows(plan.plan())
        elif plan.nodeName() == "Generate":
            row_counts[plan.generator().toString()] += (
                plan.metrics().apply("numOutputRows").value()
            )
        for i in range(plan.children().size()):
            count_generated_rows(plan.children().apply(i))

    def write_and_record(writer: DataFrameWriter, *args, **options) -> None:
        writer._df.collect()
        count_generated_rows(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return row_counts
