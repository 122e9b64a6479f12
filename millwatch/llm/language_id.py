"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each language has a Bloom filter of its n-grams, and all filters use the same hash functions. Each slot stores a bitmask
of languages, so the AND of an n-gram's slots gives all languages that contain it. The predicted language is the one
whose bit is set most often, after correcting for its filter's expected false positives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    when,
)

from millwatch.functions import exprs
from millwatch.llm.batches import Kernel, apply_batch_kernel, slices, split_words
from millwatch.workspace import scratch

UNDETERMINED = "und"
# This bounds the broadcast filter: at the default size, every eight languages take 2 MB.
MAX_LANGUAGES = 512

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_BATCH = 2**16


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter. Bit ``i % 8`` of ``slots[i // 8]`` maps to ``languages[i]``, ordered by descending training size."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]
    probes: int

    def predict(self, docs: DataFrame, min_score: float = 0.25) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``margin`` and ``accepted``, using the full ``text`` as the only input.

        The score is the fraction of the text's n-grams found in the language, corrected for false positives, and the
        margin is its lead over the runner-up. Ties go to the language with more training text. Null texts and texts
        without letters get ``und`` with score 0 and are rejected; others are accepted if ``score >= min_score``. An
        empty filter predicts ``und`` for every text and rejects only those without letters.
        """
        sc = docs.sparkSession.sparkContext
        model_bc = sc.broadcast(vars(self))
        letter_table_bc = sc.broadcast(_build_letter_table())

        def make_kernel() -> Kernel:
            model = LanguageFilter(**model_bc.value)
            return lambda texts: model._decide(texts, letter_table_bc.value)

        has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
        text = when(has_letter, make_valid_utf8("text"))
        predictions = apply_batch_kernel(
            docs, make_kernel, "lang_pred STRING, score DOUBLE, margin DOUBLE", text
        )
        return predictions.withColumn(
            "accepted",
            has_letter & (col("score") >= (min_score if self.languages else 0)),
        )

    def _decide(
        self, texts: pa.Array, letter_table: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ngram_counts, *hits = self._popcounts(texts, letter_table)
        fp_rates = self.false_positive_rates[:, None]
        scores = (
            np.reshape(hits, (-1, len(texts))) / np.maximum(ngram_counts, 1) - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        best_index = (
            np.where(ngram_counts > 0, scores.argmax(0), -1)
            if hits
            else np.full(len(texts), -1)
        )
        runner_up, best = np.sort(
            np.vstack([np.zeros((2, len(texts))), scores.clip(0, 1)]), axis=0
        )[-2:]
        return (
            np.array([*self.languages, UNDETERMINED], object)[best_index],
            best,
            best - runner_up,
        )

    def _popcounts(self, texts: pa.Array, letter_table: np.ndarray) -> list[np.ndarray]:
        """Return the n-gram count per text, followed by each language's filter hit count per text."""
        words = split_words(texts)
        counts = np.zeros((1 + len(self.languages), len(words.distinct)), np.int32)
        for hashes, word_ids in _iter_ngram_hashes(
            words.distinct, self.orders, letter_table
        ):
            masks = np.bitwise_and.reduce(
                self.slots.take(
                    _probe_positions(hashes, self.probes, self.slots.shape[1]), 1
                ),
                1,
            )
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            unique_word_ids = word_ids[starts]
            counts[0, unique_word_ids] += np.diff(starts, append=len(word_ids))
            for lang_index in range(len(self.languages)):
                hits = masks[lang_index // 8] >> lang_index % 8 & 1
                counts[1 + lang_index, unique_word_ids] += np.add.reduceat(
                    hits, starts, dtype=np.int32
                )
        return [np.bincount(words.owner, row[words.form], len(texts)) for row in counts]


def fit_language_filter(
    docs: DataFrame,
    orders: Sequence[int] = (2, 3, 5),
    min_share: float = 1e-5,
    slots: int = 2**21,
    probes: int = 3,
) -> LanguageFilter:
    """Fit a filter on every row of ``docs`` whose ``lang`` is not null and whose ``text`` has letters.

    N-grams of the lengths in ``orders`` are extracted from lower-cased, space-padded words and counted per language.
    Only those that make up at least ``min_share`` of a language's total are kept. This filters out foreign quotations
    and mislabelled texts, and caps each language at ``1 / min_share`` n-grams regardless of corpus size.
    """
    spark = docs.sparkSession
    letter_table_bc = spark.sparkContext.broadcast(_build_letter_table())
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "lang", "make_valid_utf8(text) AS text"
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: (
            part
            for batch in batches
            for part in _count_ngrams(batch, orders, letter_table_bc.value)
        ),
        "lang STRING, gram BIGINT, count BIGINT",
    )
    with scratch(spark) as store:
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(*exprs("sum(count) AS count"))
        )
        totals = counts.groupBy("lang").agg(*exprs("sum(count) AS total"))
        languages = tuple(
            row.lang
            for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        frequent_ngrams = counts.join(broadcast(totals), "lang").filter(
            col("count") >= col("total") * min_share
        )
        profiles = (
            frequent_ngrams.groupBy("lang")
            .agg(*exprs("collect_list(gram) AS grams"))
            .toArrow()
        )

    table = np.zeros((-(-len(languages) // 8), slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, hashes in zip(profiles["lang"].to_pylist(), profiles["grams"]):
        lang_index = languages.index(language)
        filled_slots = np.unique(
            _probe_positions(hashes.values.to_numpy().view(np.uint64), probes, slots)
        )
        table[lang_index // 8, filled_slots] |= 1 << lang_index % 8
        fp_rates[lang_index] = (len(filled_slots) / slots) ** probes
    return LanguageFilter(languages, table, fp_rates, tuple(orders), probes)


def _build_letter_table() -> np.ndarray:
    """Map each code point to its lower case if it is a letter or mark, else to a space. The table covers all letters."""
    normalised = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in map(chr, range(0x40000))
    )
    return np.fromiter(map(ord, normalised), np.uint32)


def _iter_ngram_hashes(
    words: pa.Array, orders: Sequence[int], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hashes, together with the index in ``words`` of each n-gram's word."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    codes = letter_table.take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
    )
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = (
        (codes[1:] != _SPACE) | (codes[:-1] != _SPACE) | (word_ids[1:] != word_ids[:-1])
    )
    codes = codes[keep_mask]
    word_ids = word_ids[keep_mask]
    for start in range(0, len(codes), _NGRAMS_PER_BATCH):
        hashes = np.zeros(_NGRAMS_PER_BATCH, np.uint64)
        for order in range(1, max(orders) + 1):
            ngram_ends = slice(start + order - 1, start + order - 1 + _NGRAMS_PER_BATCH)
            hashes = (
                hashes[: len(codes[ngram_ends])] + codes[ngram_ends]
            ) * _GOLDEN_RATIO
            hashes ^= hashes >> np.uint64(29)
            if (
                order in orders
                and (
                    within_word := word_ids[ngram_ends]
                    == word_ids[start : start + len(hashes)]
                ).any()
            ):
                yield hashes[within_word], word_ids[ngram_ends][within_word]


def _probe_positions(hashes: np.ndarray, probes: int, slots: int) -> np.ndarray:
    """Compute ``probes`` slot indices for each n-gram using double hashing."""
    step = hashes << np.uint64(32)
    probe_hashes = np.stack(
        [hashes + step * np.uint64(probe) for probe in range(probes)]
    )
    return ((probe_hashes >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).view(
        np.int64
    )


def _count_ngrams(
    batch: pa.RecordBatch, orders: Sequence[int], letter_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for each language in ``batch``."""
    for language in pc.unique(batch["lang"]):
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for text_slice in slices(texts):
            words = split_words(texts[text_slice])
            if hash_batches := list(
                _iter_ngram_hashes(words.distinct, orders, letter_table)
            ):
                hashes, word_ids = map(np.concatenate, zip(*hash_batches))
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.bincount(words.form)[word_ids]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": encoded.dictionary,
                        "count": counts,
                    }
                )
