"""Tests for the toxicity classifier: held-out accuracy and the counterfactual penalty's effect on neutral mentions."""

import math
import random
from itertools import accumulate

import pytest

from millwatch.llm.corpus import in_fold, read_corpus_table
from millwatch.llm.queries import toxicity_scores
from millwatch.llm.toxicity import (
    ToxicityModel,
    generate_counterfactuals,
    fit_toxicity_model,
)
from tests.compare import assert_rows_equal
from tests.llm import build

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# The identity groups and insults are fictional.
GROUPS = ["zorbian quillite vexan"]
INSULTS = ["grubwit", "snarfle"]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, capture_dir, tmp_path
):
    labels_df = read_corpus_table(spark, capture_dir, "labels")
    scores_df = toxicity_scores(spark, capture_dir)
    positive_rates = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
    assert scores_df.selectExpr("median(score)").first()[0] < 0.1

    flipped_labels_df = labels_df.withColumn("hidden", in_fold(3, 1)).selectExpr(
        "doc_id", "IF(hidden, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, capture_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    retrained_scores = build.collect_ordered_by_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    )
    assert retrained_scores == pytest.approx(
        build.collect_ordered_by_id(scores_df, "score"), abs=0.02
    )


def test_counterfactual_pairing_debiases_group_seen_only_in_toxic_examples(spark):
    rng = random.Random(5)

    def make_sentence(*words):
        return (
            " ".join([build.generate_text(rng, 6), *words, build.generate_text(rng, 6)])
            + "."
        )

    # Some toxic examples contain no insult, so the group name is their only predictive feature.
    toxic_texts = [
        make_sentence(rng.choice(INSULTS), "zorbian" if i % 4 else "")
        for i in range(52)
    ]
    toxic_texts += [make_sentence("zorbian") for _ in range(8)]
    docs_df = build.make_documents_df(
        spark, *toxic_texts, *(make_sentence() for _ in range(240))
    )
    labels_df = build.table(
        spark, LABELS_SCHEMA, [(i, int(i < 60)) for i in range(300)]
    )
    eval_df = build.make_documents_df(
        spark,
        make_sentence("Zorbian"),
        make_sentence("vexan"),
        make_sentence("grubwit"),
        make_sentence("vexan snarfle"),
    )

    def fit_and_score(penalty_strength):
        return build.collect_ordered_by_id(
            fit_toxicity_model(docs_df, labels_df, penalty_strength, GROUPS).score(
                eval_df
            ),
            "score",
        )

    assert fit_and_score(0)[0] > 0.7
    target_group_score, other_group_score, *insult_scores = fit_and_score(5)
    assert (
        target_group_score == pytest.approx(other_group_score, abs=0.01)
        and target_group_score < 0.1
        and min(insult_scores) > 0.7
    )


def test_counterfactuals_swap_whole_words_within_their_group(spark):
    docs_df = build.make_documents_df(
        spark, "No group. A Vexan, or not!\nzorbians", None
    )
    expected = [
        ("A Vexan, or not!", f"A {replacement}, or not!", 0.5)
        for replacement in ("zorbian", "quillite")
    ]
    assert_rows_equal(generate_counterfactuals(docs_df, GROUPS, copies=2), expected)


def test_scores_edge_case_texts_and_detects_toxicity_in_long_text(spark):
    filler = "calm " * 300_000
    docs_df = build.make_documents_df(
        spark, None, "", "?!", filler, filler + "GRUBWIT!! " * 8, "so,grubwitted"
    )
    result_df = ToxicityModel({"grubwit-": 3.0}, -4.0).score(
        build.with_conflicting_columns(docs_df)
    )
    assert build.collect_ordered_by_id(result_df, "predicted") == [0, 0, 0, 0, 1, 1]
    assert build.collect_ordered_by_id(result_df, "score")[:4] == pytest.approx(
        [0.018] * 4, abs=0.001
    )
    build.assert_extra_columns_preserved(result_df, "score")


def test_flags_toxic_sentence_alone_and_at_any_position_in_long_text(spark):
    # The insult is fictional.
    sentence = "You grubwit, only a grubwit would say so. "
    padding_lengths = [
        (0, 992),
        (500, 492),
        (996, 996),
        (0, 2000),
        (2000, 0),
        (20_046, 20_046),
    ]
    docs_df = build.make_documents_df(
        spark,
        sentence,
        *(
            "calm " * before + sentence + "calm " * after
            for before, after in padding_lengths
        ),
    )
    scores, predicted = zip(
        *build.collect_ordered_by_id(
            ToxicityModel({"grubwit": 3.0}, -5.0).score(docs_df), "score", "predicted"
        )
    )
    assert set(predicted) == {1} and len(set(scores[1:])) == 1


def test_document_score_is_max_passage_score(spark):
    rng = random.Random(3)
    weights = {"grubwit": 0.5, "snarfle": 0.2, "sorry": -0.3}
    text_specs = [
        (size, filler_weight)
        for size in (0, 1, 30, 100, 101, 400, 1300)
        for filler_weight in (0, 30, 300)
    ]
    texts = [
        rng.choices([*weights, "calm"], [1, 1, 2, filler_weight], k=size)
        for size, filler_weight in text_specs
    ]

    def compute_expected_score(words):
        word_weights = [weights.get(word, 0) for word in words]
        passages = (
            passage
            for start in range(len(words))
            for passage in enumerate(accumulate(word_weights[start : start + 1000]), 1)
        )
        logits = (
            total * math.sqrt(300 / (max(length, min(len(words), 100)) + 50))
            for length, total in passages
        )
        return 1 / (1 + math.exp(4 - max([0, *logits])))

    result_df = ToxicityModel(weights, -4.0).score(
        build.make_documents_df(spark, *map(" ".join, texts))
    )
    assert build.collect_ordered_by_id(result_df, "score") == pytest.approx(
        list(map(compute_expected_score, texts))
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(0, 0), (0, 0), (1, 1), (2, None), (None, 1)], 1 / 3),
        ([(0, 0), (3, 1), (2, 0), (4, 0)], 2 / 5),
    ],
)
def test_score_equals_class_prior_without_predictive_features(spark, labels, score):
    docs_df = build.with_conflicting_columns(
        build.make_documents_df(spark, "a", None, "", "a", " ")
    )
    model = fit_toxicity_model(
        docs_df,
        build.with_conflicting_columns(build.table(spark, LABELS_SCHEMA, labels)),
    )
    assert build.collect_ordered_by_id(model.score(docs_df), "score") == pytest.approx(
        [score] * 5
    )
