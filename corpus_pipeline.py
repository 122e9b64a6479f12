"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first four preserve
the input columns regardless of their names, and an empty input produces an empty result.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from millwatch.llm.corpus import read_corpus_table
from millwatch.llm.decontamination import find_contamination
from millwatch.llm.language_id import fit_language_filter
from millwatch.llm.line_dedup import dedup_lines
from millwatch.llm.mixing import mix_sources
from millwatch.llm.simhash import drop_near_duplicates
from millwatch.workspace import scratch, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language filter on the labelled documents and drop texts with no letters or in an unknown language."""
    return (
        fit_language_filter(docs)
        .predict(_pack_input_rows(docs))
        .filter("accepted")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop documents that lose all their lines."""
    # Joining a large corpus to its line numbers needs a shuffle, so avoid a second copy of the text in the struct.
    packed_df = _pack_input_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = dedup_lines(packed_df).filter("n_removed = 0 OR n_removed < n_lines")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    flagged_df = find_contamination(
        _pack_input_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the input's token count, with source weights smoothed halfway to uniform. Return one row per draw."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and deleted once the next is written.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as checkpoint_stack:
        for _, stage in cleaning_stages:
            with checkpoint_stack.pop_all():
                write_checkpoint = checkpoint_stack.enter_context(scratch(spark))
                docs = write_checkpoint(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _pack_input_rows(docs: DataFrame) -> DataFrame:
    """Select ID, text and a ``row`` struct of all input columns, so columns added later cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
