"""Named queries. Each applies one operator, with its production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2, size

from millwatch.llm.corpus import in_fold, read_corpus_table
from millwatch.llm.decontamination import find_contamination
from millwatch.llm.embedding_dedup import find_near_duplicate_vectors
from millwatch.llm.language_id import fit_language_filter
from millwatch.llm.line_dedup import dedup_lines
from millwatch.llm.mixing import mix_sources
from millwatch.llm.simhash import find_near_duplicate_groups
from millwatch.llm.surrogates import replace_personal_data
from millwatch.llm.token_counts import SENTENCE_END, count_tokens_by_section
from millwatch.llm.toxicity import fit_toxicity_model
from millwatch.llm.vocabularies import load_vocabulary

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SECRET_SETTING = "spark.millwatch.surrogates.secret"
# Anyone who knows the secret can verify a guess at a surrogate's original value. This default is only for trial runs.
TRIAL_SECRET = "trial"


def sentence_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens and allocate them to sentences using the majority rule."""
    token_counts = count_tokens_by_section(
        _read_documents(spark, sf_dir), load_vocabulary(VOCABULARY), SENTENCE_END
    )
    return token_counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each document's personal data with surrogates keyed by the session's ``SECRET_SETTING``."""
    pseudonymised = replace_personal_data(
        _read_documents(spark, sf_dir), spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    )
    return pseudonymised.select("doc_id", "text", "n_replaced", "kinds")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", in_fold(5, 0))
    predictions = fit_language_filter(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "accepted"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    contamination = find_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that are near duplicates of an earlier line in the corpus."""
    return dedup_lines(_read_documents(spark, sf_dir)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, sf_dir))


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix with source entropy halfway between natural and uniform."""
    mixed = mix_sources(_read_documents(spark, sf_dir))
    return mixed.select(
        "doc_id", "source", "source_weight", "n_tokens", "epoch", "mix_order"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")
