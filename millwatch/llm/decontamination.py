"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton (Aho and Corasick, CACM 1975).

Each normalised word is hashed to one symbol using a few bits of its checksum. This makes the automaton several times
smaller than a character-level one and aligns every match to word boundaries. Matches are verified against the actual
words to rule out hash collisions, then mapped back to character offsets in the original text.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    translate,
)

from millwatch.functions import exprs, unique_column_name
from millwatch.llm.batches import apply_batch_kernel
from millwatch.operators.lookup import lookup
from millwatch.workspace import scratch, stored

# Words are runs of a-z, digits and non-ASCII characters, after A-Z is lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_RANGES_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCHES_SCHEMA = f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, hit_words {_RANGES_TYPE}, hit_spans {_RANGES_TYPE}"
_PREVIOUS_MATCHES_TYPE = f"STRUCT<item_ids: ARRAY<STRING>, hit_words: {_RANGES_TYPE}>"

Range = tuple[int, int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Flag the words in each document that are part of an n-gram match with a ``benchmark`` item.

    An item has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. An n-gram is
    ``window_words`` consecutive words of one field, or the whole field if it is shorter. Adds:

    - ``n_words``, ``n_hit`` (the number of matched words) and ``contaminated``;
    - ``item_ids``, the matched items' ids as sorted strings; an item with a null id matches but is not listed;
    - ``hit_words`` and ``hit_spans``, the merged matches as half-open word and character ranges in ``text``.

    Null texts have no words, items without words match nothing, and duplicate items count once. The corpus is scanned
    once without a shuffle. N-grams are collected and broadcast in shards of about ``automaton_bytes`` (the automaton
    needs roughly 15 times that much memory); each additional shard costs one more scan.
    """
    with scratch(docs.sparkSession) as materialize:
        ngrams = materialize(_build_benchmark_ngrams(benchmark, fields, window_words))
        total_bytes = (
            ngrams.selectExpr(
                "sum(octet_length(concat_ws('', phrase, item_id)))"
            ).first()[0]
            or 1
        )
        num_shards = math.ceil(total_bytes / automaton_bytes)
        final_shard, *other_shards = (
            ngrams.filter(f"pmod(hash(phrase, item_id), {num_shards}) = {i}")
            for i in range(num_shards)
        )
        if not other_shards:
            return _scan_documents(docs, final_shard)
        join_key = unique_column_name(docs, "digest")
        matches_col = unique_column_name(docs, "earlier")
        joined = lookup(
            docs.withColumn(join_key, sha2("text", 256)),
            _find_matches_by_digest(docs, other_shards).toDF(join_key, matches_col),
            join_key,
        )
        return _scan_documents(joined, final_shard, col(matches_col)).drop(
            join_key, matches_col
        )


def _build_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return the distinct (``phrase``, ``item_id``) pairs, where ``phrase`` is a space-joined n-gram."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("field")
    )
    lowercased = translate("field", string.ascii_uppercase, string.ascii_lowercase)
    return (
        texts.select(
            "item_id",
            regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {ngram_size - 1}, 1))) AS start",
        )
        .selectExpr(
            f"array_join(slice(words, start, {ngram_size}), ' ') AS phrase", "item_id"
        )
        .distinct()
    )


def _find_matches_by_digest(docs: DataFrame, shards: Sequence[DataFrame]) -> DataFrame:
    """Return the matches from all n-gram ``shards``, grouped by text digest. Uses one automaton at a time."""
    matches = None
    for ngrams in shards:
        scanned = _scan_documents(docs.select("text"), ngrams)
        # Drop clean texts with a generator expression, because a filter would evaluate the scan a second time.
        matches_expr = "inline(IF(contaminated, array(struct(sha2(text, 256) AS digest, item_ids, hit_words)), NULL))"
        shard_matches = stored(scanned.selectExpr(matches_expr))
        matches = shard_matches if matches is None else matches.union(shard_matches)
    merge_expr = "struct(flatten(collect_set(item_ids)) AS item_ids, flatten(collect_set(hit_words)) AS hit_words) AS hits"
    return stored(matches.groupBy("digest").agg(*exprs(merge_expr)))


def _scan_documents(
    docs: DataFrame, ngrams: DataFrame, previous_matches: Column | None = None
) -> DataFrame:
    """Scan ``docs`` for ``ngrams`` and merge the results with each row's ``previous_matches``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    ids_by_phrase = {}
    for phrase, item_id in ngrams.collect():
        automaton.add_word(_hash_words_to_symbols(phrase.encode().split()))
        ids_by_phrase.setdefault(phrase.encode(), []).append(item_id)
    automaton.make_automaton()
    broadcast = docs.sparkSession.sparkContext.broadcast((automaton, ids_by_phrase))

    def kernel(texts: pa.Array, previous: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                _match_document(*row, *broadcast.value)
                for row in zip(texts.to_pylist(), previous.to_pylist())
            )
        )

    previous_col = (
        lit(None).cast(_PREVIOUS_MATCHES_TYPE)
        if previous_matches is None
        else previous_matches
    )
    scanned = apply_batch_kernel(
        docs, lambda: kernel, _MATCHES_SCHEMA, col("text").cast("binary"), previous_col
    )
    return scanned.withColumn("contaminated", col("n_hit") > 0)


def _hash_words_to_symbols(words: Sequence[bytes]) -> str:
    return (
        (
            np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint8)
            & 63
            | 64
        )
        .tobytes()
        .decode()
    )


def _match_document(
    text: bytes | None,
    previous_matches: dict | None,
    automaton: ahocorasick.Automaton,
    ids_by_phrase: dict,
) -> tuple:
    """Match one document against the automaton and return a row of ``_MATCHES_SCHEMA``."""
    normalised_text = (text or b"").translate(_BYTE_NORMALISATION_TABLE)
    words = normalised_text.split()
    matched_ids = set(previous_matches["item_ids"]) if previous_matches else set()
    ranges = (
        [(span["start"], span["end"]) for span in previous_matches["hit_words"]]
        if previous_matches
        else []
    )
    for last_index, ngram_size in (
        automaton.iter(_hash_words_to_symbols(words)) if ids_by_phrase else ()
    ):
        start, end = last_index + 1 - ngram_size, last_index + 1
        if item_ids := ids_by_phrase.get(b" ".join(words[start:end])):
            matched_ids.update(item_ids)
            ranges.append((start, end))
    merged = _merged(ranges)
    n_hit = sum(end - start for start, end in merged)
    return (
        len(words),
        n_hit,
        sorted(matched_ids - {None}),
        merged,
        _to_character_spans(normalised_text, merged) if merged else [],
    )


def _merged(ranges: Iterable[Range]) -> list[Range]:
    merged: list[Range] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _to_character_spans(
    normalised_text: bytes, word_ranges: Sequence[Range]
) -> list[Range]:
    """Convert word ranges to character spans in the original text.

    Normalisation preserves byte offsets, so they only need converting to character offsets.
    """
    text_bytes = np.frombuffer(normalised_text, np.uint8)
    word_boundaries = np.flatnonzero(
        np.diff(text_bytes != ord(" "), prepend=False, append=False)
    )
    continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)
    starts, ends = (
        (word_boundaries - np.searchsorted(continuation_offsets, word_boundaries))
        .reshape(-1, 2)
        .T
    )
    return [(int(starts[start]), int(ends[end - 1])) for start, end in word_ranges]
