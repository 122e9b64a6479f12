"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on lexical cues: words and prefixes that are much more frequent in toxic text.
Identity terms become cues when abuse targets those groups, so a neutral mention would look toxic. To mitigate this,
labelled sentences are paired with copies whose identity terms are swapped, and the logit difference ``z`` is penalised.

The penalty needs no custom solver. Including a pair's feature difference once with each label adds
``2 log(2 cosh(z / 2))`` to the logistic loss, which is a smooth approximation of ``|z|``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    create_map,
    desc,
    explode,
    get,
    lit,
    log,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.functions import exprs
from millwatch.llm.batches import (
    TokenizedTexts,
    apply_batch_kernel,
    slices,
    split_words,
)
from millwatch.workspace import scratch, spread

# Lower-case, single-word identity terms, one category per line. Terms are only swapped within a category.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer homosexual heterosexual nonbinary",
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "black white asian african arab latino hispanic mexican indian chinese european american",
    "blind deaf disabled autistic elderly young",
    "immigrants refugees foreigners citizens",
    "woman man girl boy",
    "women men girls boys",
)
PASSAGE_WORDS = 1000
# Minimum passage length for normalisation. Without it, one isolated cue could flag a text of any length.
CONTEXT_WORDS = 100

_PREFIX_LENGTHS = range(3, 9)
# A cue must exceed this lift in toxic text and this G statistic (p of about 1e-4).
# Counts are capped per document so that repetition within one document cannot dominate.
_MIN_LIFT = 3
_MIN_EVIDENCE = 15
_VOTES_PER_DOCUMENT = 5
# Toxic examples get double weight, which puts even odds near the default threshold of 0.7.
_TOXIC_WEIGHT = 2.0
_PRIOR_VARIANCE = 10.0
# A fitted intercept would also apply to the pairs, so the bias is a constant feature, scaled up to regularise it less.
_BIAS_FEATURE = 3.0
_EXAMPLE_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("weight", "double")
    .add("features", VectorUDT())
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted cue weights and bias. A cue that ends in a hyphen is a word prefix."""

    weights: Mapping[str, float]
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 at or above ``threshold``), based only on the full ``text``.

        A text's score is the maximum over its passages: all spans of up to ``PASSAGE_WORDS`` consecutive words. Adding
        words around a text of at least ``CONTEXT_WORDS`` therefore never lowers its score. A shorter text is normalised
        by its own length, or by ``CONTEXT_WORDS`` when embedded in a longer one. A null or empty text gets the same
        score as any text without cues.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(dict(self.weights))
        bias = self.bias

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                (
                    1
                    + np.tanh(
                        (_max_passage_scores(texts, broadcast_weights.value) + bias) / 2
                    )
                )
                / 2
            ]

        scored = apply_batch_kernel(
            docs, lambda: score_batch, "score DOUBLE", make_valid_utf8("text")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing_strength: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_documents: int = 50_000,
    max_cues: int = 32_768,
) -> ToxicityModel:
    """Fit a model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_documents`` labelled documents are sampled, by a hash of their id. Null ids, labels and texts are
    ignored, identical texts are deduplicated, and conflicting labels resolve to toxic. ``pairing_strength`` is the weight
    of a sentence's counterfactuals relative to a document's label; 0 disables pairing. If either class is missing,
    no cues are selected and every text scores the smoothed fraction of toxic examples.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        "doc_id", "double(toxic > 0) AS label"
    )
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*exprs("max(label) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    with scratch(docs.sparkSession) as store:
        texts = docs.where("text IS NOT NULL").selectExpr(
            "doc_id", "make_valid_utf8(text) AS text"
        )
        labelled = texts.join(
            broadcast(store(ordered_labels.limit(max_documents))), "doc_id"
        )
        sample = store(labelled.groupBy("text").agg(*exprs("max(label) AS label")))
        total_count, toxic_count = sample.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        cues = (
            _select_cues(store(_count_features(sample)), max_cues)
            if 0 < toxic_count < total_count
            else []
        )
        if not cues:
            return ToxicityModel(
                {}, math.log((toxic_count + 1) / (total_count - toxic_count + 1))
            )

        rows = sample.selectExpr(
            "text",
            "'' AS swapped",
            "label",
            f"IF(label = 1, {_TOXIC_WEIGHT}D, 1D) AS weight",
        )
        # The solver ignores zero-variance features. A blank pair makes the bias vary and adds only constant loss.
        rows = rows.union(
            docs.sparkSession.range(1).selectExpr(
                "''", "' '", "0D", f"{total_count} / 10"
            )
        )
        if pairing_strength:
            pairs = spread(
                generate_counterfactuals(sample, identity_terms), "text", "swapped"
            )
            both_labels = "explode(array(0D, 1D)) AS label"
            rows = rows.union(
                pairs.selectExpr(
                    "text", "swapped", both_labels, f"share * {pairing_strength}D"
                )
            )
        examples = rows.mapInArrow(
            lambda batches: (
                x for batch in batches for x in _build_training_examples(batch, cues)
            ),
            _EXAMPLE_SCHEMA,
        )
        *weights, bias = _fit_coefficients(store(examples))
    return ToxicityModel(dict(zip(cues, weights)), bias * _BIAS_FEATURE)


def _fit_coefficients(examples: DataFrame) -> list[float]:
    reg_param = 1 / (_PRIOR_VARIANCE * examples.selectExpr("sum(weight)").first()[0])
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        fitIntercept=False,
        standardization=False,
        tol=1e-5,
    )
    return estimator.fit(examples).coefficients.toArray().tolist()


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS, copies: int = 4
) -> DataFrame:
    """Pair each sentence (``text``) that has an identity term with ``copies`` ``swapped`` versions of equal ``share``."""
    groups = [line.split() for line in identity_terms]
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    alternatives_map = create_map(
        *(lit(item) for entry in alternatives.items() for item in entry)
    )
    pattern = rf"(?iu)\b(?:{'|'.join(alternatives)})\b"

    def swap_term(term: Column) -> Column:
        candidates = alternatives_map[lower(term)]
        offset = F.hash("text", lower(term)) % 2**30
        return get(candidates, pmod(offset + col("copy"), size(candidates)))

    swapped_terms = transform(regexp_extract_all("text", lit(pattern), 0), swap_term)
    segments = zip_with(
        split("text", pattern),
        swapped_terms,
        lambda segment, term: concat_ws("", segment, term),
    )
    return (
        docs.where(col("text").rlike(pattern))
        .select(explode(split("text", r"(?<=[.!?])\s+|\n")).alias("text"))
        .where(col("text").rlike(pattern))
        .withColumn("copy", explode(sequence(lit(1), lit(copies))))
        .select(
            "text",
            array_join(segments, "").alias("swapped"),
            lit(1 / copies).alias("share"),
        )
    )


def _extract_features(words: TokenizedTexts) -> pa.Table:
    """Return the features of each distinct word (``form``): its lower-cased alphanumeric tokens and their prefixes."""
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    tokens = pa.table(
        {"form": pc.list_parent_indices(token_lists), "feature": token_lists.flatten()}
    )
    lengths = pc.utf8_length(tokens["feature"]).to_numpy()
    tables = [tokens.filter(lengths > 0)]
    for length in _PREFIX_LENGTHS:
        form, token = tokens.filter(lengths >= length).columns
        tables.append(
            pa.table(
                {
                    "form": form,
                    "feature": pc.utf8_replace_slice(token, length, 2**31 - 1, "-"),
                }
            )
        )
    return pa.concat_tables(tables)


def _extract_cue_features(words: TokenizedTexts, cues: Sequence[str]) -> pa.Table:
    """Return only the features that are cues, encoded as indices into ``cues``."""
    form, feature = _extract_features(words).columns
    return pa.table(
        {"form": form, "feature": pc.index_in(feature, pa.array(cues, pa.string()))}
    ).drop_null()


def _length_normalisation_factor(word_counts: np.ndarray) -> np.ndarray:
    """Return the weight of one occurrence: 1 at 250 words, and less in longer texts, which have more chance matches."""
    return np.sqrt(300 / (word_counts + 50))


def _max_passage_scores(texts: pa.Array, weights: Mapping[str, float]) -> np.ndarray:
    """Return each text's maximum length-normalised sum of cue weights over its passages, floored at 0."""
    words = split_words(texts)
    form_ids, cue_ids = (
        column.to_numpy()
        for column in _extract_cue_features(words, list(weights)).columns
    )
    form_weights = np.bincount(
        form_ids, np.array(list(weights.values()))[cue_ids], len(words.distinct)
    )
    positions = np.flatnonzero(form_weights[words.form])
    cue_weights = form_weights[words.form[positions]]
    text_ids = words.owner[positions]
    word_counts = np.bincount(words.owner, minlength=len(texts))
    min_lengths = np.minimum(word_counts, CONTEXT_WORDS)[text_ids]
    ends = np.searchsorted(
        positions,
        np.minimum(positions + PASSAGE_WORDS, np.cumsum(word_counts)[text_ids]),
    )
    # The highest-scoring passage starts and ends on a cue, so extend all candidate passages one cue at a time.
    first = last = np.flatnonzero(cue_weights > 0)
    sums = np.zeros(len(first))
    max_scores = np.zeros(len(texts))
    while len(first):
        sums += cue_weights[last]
        lengths = np.maximum(positions[last] - positions[first] + 1, min_lengths[first])
        np.maximum.at(
            max_scores, text_ids[first], sums * _length_normalisation_factor(lengths)
        )
        can_extend = last + 1 < ends[first]
        first = first[can_extend]
        last = last[can_extend] + 1
        sums = sums[can_extend]
    return max_scores


def _count_occurrences(
    words: TokenizedTexts, features: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count integer-encoded ``features`` per text. Return text ids, feature ids and counts, sorted by the ids."""
    tokens = pa.table({"owner": words.owner, "form": words.form})
    matches = tokens.join(features, "form", join_type="inner", use_threads=False)
    packed_keys, counts = np.unique(
        matches["owner"].to_numpy() << 32 | matches["feature"].to_numpy(),
        return_counts=True,
    )
    return packed_keys >> 32, packed_keys & (2**32 - 1), counts


def _count_features(sample: DataFrame) -> DataFrame:
    """Return capped ``toxic`` and ``clean`` counts and ``toxic_documents`` per feature. The null feature holds word totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slices(batch["text"])
        ):
            words = split_words(rows["text"])
            label = rows["label"].to_numpy()
            form, feature = _extract_features(words).columns
            encoded = feature.combine_chunks().dictionary_encode()
            text_ids, feature_ids, counts = _count_occurrences(
                words, pa.table({"form": form, "feature": encoded.indices})
            )
            capped, is_toxic = np.minimum(counts, _VOTES_PER_DOCUMENT), label[text_ids]
            totals = label[words.owner].sum(), (1 - label[words.owner]).sum(), 0.0
            sums = (
                np.bincount(feature_ids, x, len(encoded.dictionary))
                for x in (capped * is_toxic, capped * (1 - is_toxic), is_toxic)
            )
            yield pa.record_batch(
                [
                    pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.string())]),
                    *map(np.append, sums, totals),
                ],
                ["feature", "toxic", "clean", "toxic_documents"],
            )

    partial_counts = sample.mapInArrow(
        count_partition,
        "feature STRING, toxic DOUBLE, clean DOUBLE, toxic_documents DOUBLE",
    )
    return (
        partial_counts.groupBy("feature")
        .sum()
        .toDF(*partial_counts.columns)
        .where("toxic_documents > 1 OR feature IS NULL")
    )


def _select_cues(counts: DataFrame, max_cues: int) -> list[str]:
    """Select the features most associated with toxic text, ranked by a G-test of their rates in the two classes."""
    toxic_words, clean_words = (
        counts.where("feature IS NULL").select("toxic", "clean").first()
    )
    toxic_fraction = (toxic_words + 1) / (toxic_words + clean_words + 2)
    toxic, clean = col("toxic"), col("clean")
    classes = ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    g_terms = (
        observed * log((observed + 1e-9) / (toxic + clean) / expected)
        for observed, expected in classes
    )
    candidates = (
        counts.withColumn("evidence", 2 * sum(g_terms))
        .where(
            col("feature").isNotNull()
            & (toxic / toxic_fraction > _MIN_LIFT * clean / (1 - toxic_fraction))
        )
        .where(col("evidence") > _MIN_EVIDENCE)
    )
    return [
        row.feature
        for row in candidates.orderBy(desc("evidence"), "feature").take(max_cues)
    ]


def _build_training_examples(
    batch: pa.RecordBatch, cues: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the features of ``text`` minus those of ``swapped``. Only documents (empty ``swapped``) get the bias."""
    for rows in (batch[part] for part in slices(batch["text"])):
        vectors = [
            {} if swapped else {len(cues): _BIAS_FEATURE}
            for swapped in rows["swapped"].to_pylist()
        ]
        for column, sign in (("text", 1), ("swapped", -1)):
            words = split_words(rows[column])
            text_ids, cue_ids, counts = _count_occurrences(
                words, _extract_cue_features(words, cues)
            )
            values = (
                sign
                * counts
                * _length_normalisation_factor(np.bincount(words.owner))[text_ids]
            )
            for text_id, cue_id, value in zip(
                text_ids.tolist(), cue_ids.tolist(), values.tolist()
            ):
                vectors[text_id][cue_id] = vectors[text_id].get(cue_id, 0) + value
        sparse_vectors = [
            (0, len(cues) + 1, sorted(vector), [vector[i] for i in sorted(vector)])
            for vector in vectors
        ]
        yield pa.record_batch(
            [rows["label"], rows["weight"], sparse_vectors],
            to_arrow_schema(_EXAMPLE_SCHEMA),
        )
