"""Pseudonymise personal data (PII) with keyed, format-preserving surrogates that keep the text natural.

Each entity maps to one unique surrogate across the corpus, regardless of how its mentions are formatted.
Surrogates preserve the kind, script and format of the original, and the gender of names. Only built-in functions
are used. See ``entities.py`` for the supported kinds.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    left,
    lit,
    regexp_extract_all,
    sha2,
    split,
    str_to_map,
    translate,
    when,
    zip_with,
)

from millwatch.functions import exprs, unique_column_name, let
from millwatch.llm import entities
from millwatch.llm.corpus import document_key, explode_documents
from millwatch.operators.lookup import broadcast_if_small, salted_left_join
from millwatch.workspace import Materializer, scratch, stored

# After this many collisions a format's value space is considered exhausted, and each retry adds one more digit.
EXACT_FORMAT_ATTEMPTS = 24


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the personal data in ``text``, and add ``n_replaced`` and the sorted ``kinds`` that were replaced.

    The result is deterministic for a given ``secret`` and corpus. A surrogate is rejected if it collides with a real
    value in the corpus or another entity's surrogate. The given-name lists are too small for that, so those names are
    permuted within their script and gender, and none maps to itself. Texts without personal data, including null and
    empty ones, are returned unchanged. Duplicate rows get the same result.

    A key derived from the secret appears in query plans, so treat plans and event logs as secret too.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    document_col = unique_column_name(docs, "document")
    edits_col = unique_column_name(docs, "edits")
    pattern = entities.build_mention_pattern(col("text"))
    with scratch(docs.sparkSession) as store:
        mentions = store(_extract_mentions(docs, pattern))
        distinct_entities = store(
            mentions.filter("value IS NOT NULL").select("kind", "value").distinct()
        )
        surrogates = assign_surrogates(distinct_entities, key, store)
        formatted = entities.apply_mention_format(
            col("kind"), col("written"), col("surrogate")
        )
        replacements = stored(
            salted_left_join(
                mentions.distinct(), surrogates, "kind", "value", row_id="document"
            )
            .withColumn("new", concat("lead", coalesce(formatted, "written")))
            .groupBy("document")
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(number, new))).new AS new",
                    "count(surrogate) AS n_replaced",
                    "sort_array(collect_set(kind) FILTER (WHERE surrogate IS NOT NULL)) AS kinds",
                )
            )
            .filter("n_replaced > 0")
            .selectExpr(
                f"document AS {document_col}",
                f"struct(new, n_replaced, kinds) AS {edits_col}",
            )
        )
    edits = col(edits_col)
    segments = zip_with(
        split("text", pattern),
        edits.new,
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    columns = {
        "text": when(edits.isNull(), col("text")).otherwise(array_join(segments, "")),
        "n_replaced": coalesce(edits.n_replaced, lit(0)),
        "kinds": coalesce(edits.kinds, array()),
    }
    keyed = docs.withColumn(document_col, document_key())
    return (
        keyed.join(broadcast_if_small(replacements), document_col, "left")
        .withColumns(columns)
        .drop(document_col, edits_col)
    )


def assign_surrogates(
    distinct_entities: DataFrame, key: str, store: Materializer
) -> DataFrame:
    """Assign each distinct entity (``kind``, ``value``) a unique ``surrogate``.

    Listed given names are permuted. For all other entities, candidates are generated in rounds and must not match a
    real value. When candidates collide, the entity with the smallest value keeps the candidate and the others retry.
    """
    name_mapping = _build_given_name_mapping(key)
    is_given_name = col("kind") == entities.GIVEN_NAME
    mapped_name = str_to_map(
        lit(",".join(f"{name}:{surrogate}" for name, surrogate in name_mapping.items()))
    )[col("value")]
    assigned = [
        distinct_entities.filter(is_given_name).select(
            "kind", "value", mapped_name.alias("surrogate")
        )
    ]

    real_values = distinct_entities.selectExpr("kind", "value AS surrogate")
    candidate = _generate_candidate(key).alias("surrogate")
    is_first = expr(
        "row_number() OVER (PARTITION BY kind, lower(surrogate) ORDER BY value NULLS FIRST) = 1"
    )
    pending = distinct_entities.filter(~is_given_name)
    for attempt in itertools.count():
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reduce(
            DataFrame.union, (batch.drop("value") for batch in assigned), real_values
        )
        candidates = store(
            pending.withColumn("attempt", lit(attempt))
            .select("kind", "value", candidate)
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn(
                "won",
                is_first & ~col("surrogate").rlike(f"^(?:{'|'.join(name_mapping)})$"),
            )
            .filter("value IS NOT NULL")
        )
        assigned.append(candidates.filter("won").drop("won"))
        pending = candidates.filter("NOT won").select("kind", "value")


def _extract_mentions(docs: DataFrame, pattern: Column) -> DataFrame:
    """Return a row per match: ``document``, ``number``, ``kind``, ``lead``, ``written`` and canonical ``value``."""
    return (
        explode_documents(
            docs, regexp_extract_all("text", pattern, 0), "number", "match"
        )
        .select(
            "document", "number", inline(array(entities.parse_mention(col("match"))))
        )
        .withColumn("value", entities.canonicalise_value(col("kind"), col("written")))
    )


def _generate_candidate(key: str) -> Column:
    """Generate an entity's candidate for one attempt. Nested keyed hashes make the seed unpredictable without the key."""
    inner_hash = sha2(
        concat_ws("\0", lit(key), "kind", "value", col("attempt").cast("string")), 256
    )

    def generate_from_seed(seed: Column) -> Column:
        digits = translate(seed, "abcdef", "012345")
        suffix = left(
            digits, greatest(col("attempt") + 1 - EXACT_FORMAT_ATTEMPTS, lit(0))
        )
        return concat(
            entities.generate_surrogate(col("kind"), col("value"), seed), suffix
        )

    return let(sha2(concat(lit(key), inner_hash), 256), generate_from_seed)


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each listed given name to the next name of the same script and gender, in cyclic HMAC order."""
    mapping = {}
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return mapping
