"""Tests for language identification: held-out accuracy and Bloom filter scores versus exact n-gram sets."""

import random
import string

import pytest

from millwatch.llm.corpus import in_fold, read_corpus_table
from millwatch.llm.language_id import fit_language_filter
from millwatch.llm.queries import language_predictions
from tests.compare import assert_rows_equal
from tests.llm import build

LABELLED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def extract_char_ngrams(text):
    return [
        f" {word} "[i : i + n]
        for word in text.split()
        for n in (2, 3, 5)
        for i in range(len(word) + 3 - n)
    ]


@pytest.fixture(scope="module")
def tongues():
    """Return training and test texts for eleven synthetic languages, more than fit in a one-byte bitmask."""
    rng = random.Random(3)
    syllables_by_lang = {
        f"l{n}": " ".join(
            "".join(rng.sample(string.ascii_lowercase, 2)) for _ in range(12)
        )
        for n in range(11)
    }
    return {
        lang: (
            build.generate_text(rng, 300, syllables),
            build.generate_text(rng, 400, syllables),
        )
        for lang, syllables in syllables_by_lang.items()
    }


@pytest.mark.parametrize(("slots", "tolerance"), [(2**21, 0.001), (2000, 0.06)])
def test_scores_match_exact_ngram_overlap_even_at_high_false_positive_rates(
    spark, tongues, slots, tolerance
):
    train_df = build.table(
        spark,
        LABELLED_DOCUMENTS_SCHEMA,
        [(0, train_text, lang) for lang, (train_text, _) in tongues.items()],
    )
    model = fit_language_filter(train_df, slots=slots)
    unknown_lang_text = build.generate_text(
        random.Random(4), 2000, " ".join("абвгдежзиклмнопрстуфхцчшщыэюя")
    )
    test_df = build.make_documents_df(
        spark, *(test_text for _, test_text in tongues.values()), unknown_lang_text
    )
    *predictions, unknown_lang_row = sorted(model.predict(test_df).collect())
    for row, (lang, (train_text, test_text)) in zip(
        predictions, tongues.items(), strict=True
    ):
        train_ngrams = set(extract_char_ngrams(train_text))
        assert row.lang_pred == lang and row.accepted
        overlap_ratio = sum(
            ngram in train_ngrams for ngram in extract_char_ngrams(test_text)
        ) / len(extract_char_ngrams(test_text))
        assert row.score == pytest.approx(overlap_ratio, abs=tolerance)
    assert unknown_lang_row.score < 2 * tolerance and not unknown_lang_row.accepted
    assert slots > 2000 or model.false_positive_rates.min() > 0.4


def test_classifies_held_out_documents_without_label_leakage(
    spark, capture_dir, tmp_path
):
    docs_df = read_corpus_table(spark, capture_dir, "documents")
    predictions_df = language_predictions(spark, capture_dir)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    assert (
        min(
            held_out_df.selectExpr(
                "avg(int(lang = lang_pred))", "avg(int(accepted))"
            ).first()
        )
        >= 0.99
    )

    relabelled_df = docs_df.withColumn("hidden", in_fold(5, 0)).selectExpr(
        "doc_id", "text", "IF(hidden, 'xx', lang) AS lang"
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(language_predictions(spark, str(tmp_path)), predictions_df)


def test_handles_edge_case_rows(spark):
    train_rows = [(1, "aba tie", "small"), *[(None, "ÉTÉ tie", "large")] * 2]
    train_rows += [(2, None, "x"), (3, "12", "y"), (4, "z", None)]
    model = fit_language_filter(
        build.with_conflicting_columns(
            build.table(spark, LABELLED_DOCUMENTS_SCHEMA, train_rows)
        )
    )
    assert model.languages == ("large", "small")
    long_text = "été " * 50_000 + "aba," * 150_000
    docs_df = build.make_documents_df(
        spark, None, "", "1 2 !\u0301", "tie", "été", long_text, "q"
    )
    result_df = model.predict(build.with_conflicting_columns(docs_df))
    expected = [
        *[("und", False)] * 3,
        ("large", True),
        ("large", True),
        ("small", True),
        ("large", False),
    ]
    assert build.collect_ordered_by_id(result_df, "lang_pred", "accepted") == expected
    assert build.collect_ordered_by_id(result_df, "score")[:5] == [0, 0, 0, 1, 1]
    build.assert_extra_columns_preserved(result_df, "score", "margin", "accepted")


def test_filter_fitted_on_empty_data_rejects_only_texts_without_letters(spark):
    result_df = fit_language_filter(
        build.table(spark, LABELLED_DOCUMENTS_SCHEMA, [])
    ).predict(build.make_documents_df(spark, "word", "42"))
    assert build.collect_ordered_by_id(result_df, "lang_pred", "score", "accepted") == [
        ("und", 0, True),
        ("und", 0, False),
    ]
