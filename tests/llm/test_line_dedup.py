"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import math
import random
import re
from fractions import Fraction

import pytest
import regex

from millwatch.llm import line_dedup
from millwatch.llm.corpus import read_corpus_table
from millwatch.llm.line_dedup import dedup_lines
from millwatch.llm.queries import deduplicated_lines
from millwatch.session import temporary_defaults
from millwatch.workspace import stored
from tests.compare import assert_rows_equal
from tests.llm import build


def deduplicate_brute_force(docs, threshold=Fraction(4, 5)):
    seen_word_sets = []
    for doc_id, text in sorted(docs):
        kept_lines, n_lines = [], 0
        for line in text.split("\n"):
            words = frozenset(regex.findall(line_dedup.WORD, line.lower()))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
                if words
            )
            if not any(
                n * threshold.denominator >= threshold.numerator * (total - n)
                for n, total in overlaps
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
            n_lines += bool(words)
        yield doc_id, "\n".join(kept_lines), n_lines, text.count("\n") + 1 - len(
            kept_lines
        )


def generate_near_duplicate_lines(seed):
    """Generate documents from variants of 1- to 400-word lines, with similarities above and below the threshold."""
    rng, lines = random.Random(seed), []
    for size in [*range(1, 14), 20, 40, 60, 64, 66, 70, 130, 400]:
        base_words = [f"w{i}" for i in rng.sample(range(3 * size + 5), size)]
        for _ in range(25):
            words = rng.sample(base_words, size - rng.randint(0, size // 4))
            lines.append(
                " ".join(
                    words
                    + [
                        f"x{rng.randrange(60)}"
                        for _ in range(rng.randint(0, size // 6 + 1))
                    ]
                )
            )
    rng.shuffle(lines)
    return [(i * 7 - 50, "\n".join(lines[i::40])) for i in range(40)]


def generate_boundary_pairs(threshold):
    """Pair each line with its shortest subset that meets the threshold, alternating which one comes first."""
    docs = []
    for size in range(1, 140):
        words = [f"s{size}w{i}" for i in range(size)]
        pair = [
            " ".join(words),
            " ".join(reversed(words[: math.ceil(size * threshold)])),
        ]
        docs.append((size, "\n".join(pair if size % 2 else reversed(pair))))
    return docs


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_removes_only_near_duplicates_of_earlier_lines(spark, threshold):
    docs = generate_near_duplicate_lines(threshold)
    assert_rows_equal(
        dedup_lines(build.documents(spark, docs), float(threshold)),
        deduplicate_brute_force(docs, Fraction(threshold)),
    )


def test_common_words_and_tiling_do_not_affect_results(spark, monkeypatch, at_scale):
    monkeypatch.setattr(line_dedup, "COMMON_CLASS", 3)
    monkeypatch.setattr(line_dedup, "TILE_POSTINGS", 2)
    assert_rows_equal(
        dedup_lines(build.documents(spark, generate_near_duplicate_lines(4))),
        deduplicate_brute_force(generate_near_duplicate_lines(4)),
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_candidate_filters_keep_pairs_at_threshold_boundary(spark, threshold):
    docs = generate_boundary_pairs(Fraction(threshold))
    assert_rows_equal(
        dedup_lines(build.documents(spark, docs), float(threshold)),
        deduplicate_brute_force(docs, Fraction(threshold)),
    )


def test_query_matches_brute_force(spark, small_capture_dir):
    docs = (
        read_corpus_table(spark, small_capture_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        deduplicated_lines(spark, small_capture_dir), deduplicate_brute_force(docs)
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    docs_df = build.make_documents_df(
        spark, "a b c d\n\n--", "D, c; B a e!\n--\nnew", "a b c d e f\na b c x\nnew"
    )
    assert build.collect_ordered_by_id(dedup_lines(docs_df), "text") == [
        "a b c d\n\n--",
        "--\nnew",
        "a b c x",
    ]


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{n}" for n in range(50_000))
    many_lines = "\n".join(f"l{n}" for n in range(20_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (3, "same"),
        (4, "own"),
        (4, "own"),
        (5, long_line),
    ]
    rows += [(6, f"{long_line} more"), (7, f"{many_lines}\n{many_lines}")]
    result_df = dedup_lines(
        build.with_conflicting_columns(build.documents(spark, rows))
    )
    expected = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (None, "same", 1, 0),
        (3, "", 1, 1),
        *[(4, "own", 1, 0)] * 2,
    ]
    expected += [(5, long_line, 1, 0), (6, "", 1, 1), (7, many_lines, 40_000, 20_000)]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )
    build.assert_extra_columns_preserved(result_df, "n_lines")


def test_word_frequency_table_is_not_copied_into_rows(spark, written_plans):
    dedup_lines(build.make_documents_df(spark, "a b"))
    plans = "".join(written_plans)
    assert re.search(r"lambdafunction\([^\n]*[sS]ubquery", plans)
    assert not re.search(r"\[id=#\d+\] AS classes", plans)


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_multiple_passes_bands_and_tile_groups_find_all_matches(
    spark, monkeypatch, threshold
):
    for name, value in {
        "PASS_LINES": 300,
        "BANDED_CLASS": 1,
        "TILE_POSTINGS": 2,
        "_GROUP_TILES": 1,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    docs = generate_near_duplicate_lines(5) + [
        (doc_id + 1000, text)
        for doc_id, text in generate_boundary_pairs(Fraction(threshold))
    ]
    assert_rows_equal(
        dedup_lines(build.documents(spark, docs), float(threshold)),
        deduplicate_brute_force(docs, Fraction(threshold)),
    )


def test_no_single_shuffle_contains_all_words_or_postings(
    spark, monkeypatch, shuffle_sizes
):
    monkeypatch.setattr(line_dedup, "PASS_LINES", 500, raising=False)
    rng, n_lines, n_words = random.Random(3), 2000, 50
    texts = [
        " ".join(f"w{i}" for i in rng.sample(range(20_000), n_words))
        for _ in range(n_lines)
    ]
    deduped_df = dedup_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    )
    assert max(shuffle_sizes()) < n_lines * n_words * 8 / 2
    assert build.collect_ordered_by_id(deduped_df, "text") == texts


def test_frequent_word_candidates_are_pruned_without_shuffling_words(
    spark, monkeypatch, shuffle_sizes
):
    monkeypatch.setattr(line_dedup, "COMMON_CLASS", 3)
    monkeypatch.setattr(line_dedup, "PASS_LINES", 500)
    rng, n_lines, n_words = random.Random(4), 2000, 40
    texts = [
        " ".join(f"w{i}" for i in rng.sample(range(4000), n_words))
        for _ in range(n_lines)
    ]
    deduped_df = dedup_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    )
    assert max(shuffle_sizes()) < n_lines * n_words * 8 / 2
    assert sum(shuffle_sizes()) < n_lines * n_words * 8 * 1.75, shuffle_sizes()
    assert build.collect_ordered_by_id(deduped_df, "text") == texts


def test_finds_all_matches_with_skewed_keys_and_merged_frequency_classes(
    spark, monkeypatch
):
    for name, value in {
        "CROWDED_POSTINGS": 8,
        "COMMON_CLASS": 8,
        "_COMMON_ONE_IN": 1,
        "BANDED_CLASS": 4,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    docs = generate_near_duplicate_lines(6) + [
        (doc_id + 1000, text)
        for doc_id, text in generate_boundary_pairs(Fraction(4, 5))
    ]
    assert_rows_equal(
        dedup_lines(build.documents(spark, docs)), deduplicate_brute_force(docs)
    )


def test_posting_count_does_not_grow_with_pass_count(spark, monkeypatch, exploded_rows):
    rng, posting_counts = random.Random(7), []
    docs_df = build.make_documents_df(
        spark,
        *(" ".join(f"w{n}" for n in rng.sample(range(4000), 100)) for _ in range(400)),
    )
    for pass_lines in (400, 100):
        monkeypatch.setattr(line_dedup, "PASS_LINES", pass_lines)
        exploded_rows.clear()
        dedup_lines(docs_df)
        posting_counts.append(
            sum(
                n_rows
                for generator, n_rows in exploded_rows.items()
                if "posexplode(prefix" in generator
            )
        )
    assert 0 < posting_counts[1] < 1.1 * posting_counts[0]


def test_banding_replicates_few_postings_of_borderline_frequent_words(
    spark, monkeypatch, exploded_rows
):
    monkeypatch.setattr(line_dedup, "BANDED_CLASS", 2)
    rng = random.Random(9)
    texts = [
        " ".join(f"w{n}" for n in rng.sample(range(4000), rng.randint(20, 200)))
        for _ in range(400)
    ]
    dedup_lines(build.make_documents_df(spark, *texts))
    n_banded_postings = sum(
        n_rows for generator, n_rows in exploded_rows.items() if "ln(" in generator
    )
    assert (
        0 < n_banded_postings < 1.25 * sum(len(line.split()) // 5 + 1 for line in texts)
    )


def test_no_single_shuffle_contains_all_words_when_every_line_has_a_near_duplicate(
    spark, monkeypatch, shuffle_sizes
):
    monkeypatch.setattr(line_dedup, "PASS_LINES", 1200)
    rng, n_lines, n_words = random.Random(8), 2000, 50
    originals = [
        " ".join(f"w{i}" for i in rng.sample(range(50_000), n_words))
        for _ in range(n_lines // 2)
    ]
    texts = [*originals, *(f"{line} more" for line in originals)]
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = dedup_lines(
            spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
        )
    assert max(shuffle_sizes()) < n_lines * n_words * 8 / 2
    assert build.collect_ordered_by_id(deduped_df, "text") == originals + [""] * len(
        originals
    )


def test_words_of_near_duplicates_are_shuffled_once(spark, shuffle_sizes):
    rng = random.Random(10)
    n_lines = 400
    n_words = 500
    originals = [
        " ".join(f"w{i}" for i in rng.sample(range(10**6), n_words))
        for _ in range(n_lines // 2)
    ]
    texts = [*originals, *(f"{line} more" for line in originals)]
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = dedup_lines(
            spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"),
            0.95,
        )
    assert (
        sum(size > n_lines * n_words * 8 * 0.75 for size in shuffle_sizes()) == 1
    ), shuffle_sizes()
    assert build.collect_ordered_by_id(deduped_df, "text") == originals + [""] * len(
        originals
    )


def test_repeated_words_are_stored_compactly(spark, table_sizes):
    rng = random.Random(11)
    n_lines = 2000
    n_words = 200
    texts = [
        " ".join(f"w{i}" for i in rng.sample(range(16_000), n_words))
        for _ in range(n_lines)
    ]
    deduped_df = dedup_lines(
        spark.createDataFrame(
            list(enumerate(texts)), "doc_id BIGINT, text STRING"
        ).coalesce(1)
    )
    assert max(table_sizes) < n_lines * n_words * 2.5
    assert build.collect_ordered_by_id(deduped_df, "text") == texts


def test_regex_extracts_runs_of_words(spark, written_plans):
    dedup_lines(build.make_documents_df(spark, "a b"))
    (pattern,) = re.findall(r"regexp_extract_all\(.*?, (.*?), 0\)", written_plans[0])
    assert len(regex.findall(pattern, "one two\ndéjà vu три слова, then a comma")) == 2


def test_tokenization_matches_word_pattern_for_every_character(spark):
    # Synthetic data: each code point, assigned or not, placed before, inside and after words in two scripts.
    characters = [
        chr(code_point)
        for code_point in range(0x20100)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    lines = [f"{char}a{char}B  я{char}{char}c {char}" for char in characters]
    docs_df = build.make_documents_df(
        spark, None, "", " \n\n, \r\n", *("\n".join(lines[i::50]) for i in range(50))
    )
    lines_df = docs_df.selectExpr(
        "doc_id", "posexplode(split(lower(text), '\\n')) AS (line_no, line)"
    )
    words_expr = f"array_distinct(transform(regexp_extract_all(line, r'{line_dedup.WORD}', 0), word -> xxhash64(word)))"
    expected_df = lines_df.selectExpr(
        "doc_id", "line_no", f"{words_expr} AS words"
    ).filter("size(words) > 0")
    hashed_df = (
        line_dedup._hash_lines(docs_df)
        .filter("size > 0")
        .select("place.document.doc_id", "place.line_no", "words")
    )
    assert hashed_df.count() == expected_df.count() > len(characters)
    assert hashed_df.exceptAll(expected_df).isEmpty()


def test_posting_comparison_columns_are_not_nullable(spark):
    lines_df = stored(
        line_dedup._hash_lines(build.make_documents_df(spark, "a b c", "c b a"))
    )
    token_order = line_dedup._TokenFrequencyOrder(lines_df, 2, stored)
    postings_df = line_dedup._build_postings(
        stored(
            token_order.prefixes(
                lines_df, line_dedup._JaccardBounds(0.8), all_signatures=False
            )
        )
    )
    assert postings_df.count() == 2
    assert not [
        field.name
        for field in postings_df.drop("token", "place").schema
        if field.nullable
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "0.9"])
def test_signature_prefilter_rounding_causes_no_false_negatives(spark, threshold):
    docs = generate_boundary_pairs(Fraction(threshold))
    assert_rows_equal(
        dedup_lines(build.documents(spark, docs), float(threshold)),
        deduplicate_brute_force(docs, Fraction(threshold)),
    )
