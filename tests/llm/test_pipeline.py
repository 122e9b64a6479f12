"""Tests for corpus pipeline stages on synthetic data, operator query plans and empty input handling."""

import inspect
import random
import re

import pytest

import corpus_pipeline
from millwatch.llm import queries
from millwatch.llm.corpus import read_corpus_table
from millwatch.llm.quotations import build_conversations
from millwatch.session import temporary_defaults
from millwatch.sources.files import Location
from millwatch.workspace import stored
from tests.compare import assert_rows_equal
from tests.llm import build

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def formatted_conversations(spark, sf_dir):
    return build_conversations(read_corpus_table(spark, sf_dir, "conversations"))


QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(spark, small_capture_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "benchmark", "labels", "embeddings", "conversations"):
        read_corpus_table(spark, small_capture_dir, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, folder):
    rng = random.Random(8)
    clean_texts = [build.generate_text(rng, 80) for _ in range(6)]
    benchmark_text = build.generate_text(rng, 12)
    long_text = build.generate_text(rng, 30_000)
    # The rewrapped text shares no lines with the original but has the same fingerprint.
    rewrapped = re.sub(r"((?:\S+ ){19}\S+) ", "\\1\n", clean_texts[3])
    texts = [
        *clean_texts[:4],
        long_text,
        None,
        "",
        "12 34",
        "совсем чужой язык",
        clean_texts[0],
        f"{clean_texts[1]}\n{clean_texts[4]}",
    ]
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id < 5 else None,
            "a" if doc_id % 2 else None,
            len(text or ""),
        )
        for doc_id, text in enumerate(
            [*texts, rewrapped, f"{clean_texts[5]} {benchmark_text}"]
        )
    ]
    docs_df = build.with_conflicting_columns(
        build.table(spark, DOCUMENTS_SCHEMA, [*rows, rows[2]])
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    build.table(
        spark, "item_id BIGINT, text STRING", [(1, benchmark_text)]
    ).write.parquet(f"{folder}/benchmark.parquet")

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    retained_ids_by_stage = ([2, 9, 10, 11, 12], [2, 10, 11, 12], [10, 12], [10])
    for (_, stage), expected_ids in zip(
        cleaning_stages, retained_ids_by_stage, strict=True
    ):
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*range(5), *expected_ids]
        )
        build.assert_extra_columns_preserved(docs_df)
    assert_rows_equal(
        docs_df.where("doc_id = 10").select("text", "n_chars"),
        [(clean_texts[4], len(clean_texts[4]))],
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    assert_rows_equal(mixed_df, mix_stage(spark, docs_df, folder))
    assert mixed_df.where("doc_id = 1").count() == 4


@pytest.mark.parametrize(
    "query", [*QUERIES, formatted_conversations, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_surrogates,
        queries.deduplicated_lines,
        formatted_conversations,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_capture_dir, written_plans, query
):
    stored(query(spark, small_capture_dir))
    assert len(written_plans) > 2
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_line_dedup_shuffles_text_only_once(spark, at_scale, shuffle_sizes):
    rng, n_chars = random.Random(2), 200_000
    rows = [
        (doc_id, rng.randbytes(n_chars // 2).hex(), "xx", "a", n_chars)
        for doc_id in range(5)
    ]
    deduped_df = stored(
        corpus_pipeline.remove_repeated_lines(
            spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), ""
        )
    )
    assert max(shuffle_sizes()) < 1.2 * n_chars * len(rows)
    assert_rows_equal(deduped_df, rows)


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, folder, monkeypatch
):
    build.make_documents_df(spark, "a").coalesce(1).write.parquet(
        f"{folder}/documents.parquet"
    )
    input_files, existing_by_stage = [], []

    def recording_stage(spark, docs_df, sf_dir):
        input_files.append(Location(spark, docs_df.inputFiles()[0]))
        existing_by_stage.append(
            [i for i, file in enumerate(input_files) if file.exists()]
        )
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", recording_stage)] * 4)
    assert_rows_equal(corpus_pipeline.run(spark, folder), [(0, "a")])
    assert existing_by_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_line_dedup_limits_shuffle_size_when_all_words_are_frequent(
    spark, monkeypatch, shuffle_sizes
):
    monkeypatch.setattr("millwatch.llm.line_dedup.COMMON_CLASS", 3)
    monkeypatch.setattr("millwatch.llm.line_dedup.PASS_LINES", 500)
    rng = random.Random(5)
    texts = [
        " ".join(f"w{i}" for i in rng.sample(range(4000), 40)) for _ in range(2000)
    ]
    rows = [
        (doc_id, text, "xx", "a", len(text))
        for doc_id, text in enumerate([*texts, f"{texts[0]} more"])
    ]
    deduped_df = stored(
        corpus_pipeline.remove_repeated_lines(
            spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), ""
        )
    )
    assert max(shuffle_sizes()) < sum(map(len, texts))
    assert_rows_equal(deduped_df, rows[:-1])


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [(10**6, 0), (-1, 1)])
def test_near_dedup_shuffles_text_at_most_once(
    spark, monkeypatch, shuffle_sizes, broadcast_bytes, shuffles
):
    monkeypatch.setattr("millwatch.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    rng, n_chars = random.Random(6), 200_000
    long_rows = [
        (doc_id, rng.randbytes(n_chars // 2).hex(), "xx", "a", n_chars)
        for doc_id in range(5)
    ]
    repeated_rows = [
        (5, "twice", "xx", "a", 5),
        (None, "no id", None, None, 5),
        (6, None, None, None, 0),
    ]
    dropped_rows = [
        (7, "Twice", "xx", "a", 5),
        (None, "twice", "xx", "a", 5),
        (8, "", "xx", "a", 0),
    ]
    docs_df = spark.createDataFrame(
        long_rows + 2 * (repeated_rows + dropped_rows), DOCUMENTS_SCHEMA
    )
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = stored(
            corpus_pipeline.keep_one_of_near_duplicates(spark, docs_df, "")
        )
    assert sum(shuffle_sizes()) < (shuffles + 0.2) * n_chars * len(long_rows)
    assert_rows_equal(deduped_df, long_rows + repeated_rows)
