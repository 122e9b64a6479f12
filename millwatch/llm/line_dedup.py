"""Line-level near-duplicate removal using an exact set-similarity join (Xiao et al., WWW 2008).

Each line's words are sorted from rare to common. Two similar lines must then share a word among their first few, the
prefix, so only prefix words are joined. Every filter is a necessary condition for similarity, so no match is missed.

A line is dropped as soon as one earlier match is found, which avoids enumerating all pairs in a duplicate cluster:

1. Lines with the same words in the same order are deduplicated by aggregation.
2. A semi-join prunes the lines that have no candidate match, which is nearly all of them.
3. Each remaining line is verified against a few likely matches, which resolves the large clusters.
4. The lines that are still unmatched are joined with all their candidates.

The word arrays of all lines are materialised once; only those of the lines remaining after step 2 are shuffled.
Steps 2 to 4 run in passes, so disk usage stays proportional to the corpus even if every line has a near-duplicate.

Only built-in functions are used. Words are compared by 64-bit hashes, and word sequences by 128-bit digests.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from millwatch.functions import exprs, unique_column_name, let
from millwatch.llm.corpus import document_key, explode_documents
from millwatch.llm.tiles import with_tiles
from millwatch.operators.lookup import broadcast_if_small
from millwatch.operators.ordered import take_first_n_per_group
from millwatch.workspace import Materializer, scratch, get_shuffle_partitions, stored

_IN_WORDS = r"\p{L}\p{M}\p{N}"
WORD = f"[{_IN_WORDS}]+"
# Java matches an explicit list of these characters with a lookup table, which is faster than checking categories.
_LATIN_1 = "".join(filter(str.isalnum, map(chr, range(256))))
# A run of words, spaces and newlines, ending at any other character.
_PHRASE = rf"[{_IN_WORDS}\n][{_LATIN_1} \n]*[{_IN_WORDS} \n]*"

# The highest frequency class. A word's class is log2 of the number of lines that contain it.
COMMON_CLASS = 14
# In a large corpus the lowest classes are merged, so that a word in the highest occurs in at least 1 in N lines.
_COMMON_ONE_IN = 64
# At or above this class (before merging), a word's postings are joined only within line-size bands.
BANDED_CLASS = 7
# Postings near a band boundary are replicated, so bands start wide and are halved at these class offsets.
_HALVED_AFTER = (2, 4)
_BAND_BITS = 8
# Hot-key threshold: a (word, band) key with this many postings is too large to join in one task.
CROWDED_POSTINGS = 16_384
TILE_POSTINGS = 256
# Target number of lines per pass. Postings are joined in several passes to limit peak disk usage.
PASS_LINES = 500_000
_MAX_PASSES = 4
# Shuffle cost of a candidate line in the later steps, relative to that of a line in the semi-join.
_SUSPECT_WEIGHT = 3
# Tiles per group and maximum number of groups. A probe row is replicated to each group of its word's tiles.
_GROUP_TILES, _MAX_GROUPS = 16, 16
# A token packs a word's class (high bits) and truncated hash (low bits). Collisions only add candidates.
_CLASS_BITS, _TOKEN_BITS = 4, 36
# Pass boundaries align to token buckets this many bits wide, giving 64 buckets per class.
_STEP_BITS = _TOKEN_BITS - 6
# The class lookup table uses 8 bytes per counter, so it never exceeds 32 MB.
_MIN_COUNTER_BITS, _MAX_COUNTER_BITS = 12, 22
# Coalesce factor for stages with per-task overhead, such as an output file or a partial count of every word seen.
_PARTITIONS_PER_TASK = 4
# 64-bit signatures: a predicate for the words each covers, and the line size above which it is needed for selectivity.
_SIGNATURES = {
    "bits": ("true", 0),
    "odd_bits": ("word & 64 = 64", 64),
    "even_high_bits": ("word & 192 = 128", 160),
    "odd_high_bits": ("word & 192 = 192", 160),
}
# Likely-match search limits: rarest words per line, neighbours per word, and top candidates to verify.
_RAREST, _NEIGHBOURS, _GUESSES = 6, 6, 3
_WORDS_PER_MEETING = 128
_LARGER = "greatest(x.size, y.size)"


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from ``text`` each line whose word set has a Jaccard similarity >= ``threshold`` with an earlier line's.

    Words are lower-cased runs of letters and digits. Lines are ordered by ``doc_id``, nulls first, then by position,
    and a removed line still counts as an earlier line. Adds the counts ``n_lines`` (lines with words) and ``n_removed``.

    Lines without words are always kept, and a null text stays null. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by their digests.
    """
    key_col = unique_column_name(docs, "document")
    kept_col = unique_column_name(docs, "kept")
    spark = docs.sparkSession
    with scratch(spark, compact=True) as store, scratch(
        spark, compact=True, word_lists=True
    ) as store_words:
        hashed_lines = store_words(_hash_lines(docs)).filter("size > 0")
        first_ids = _LineIdBitmap(_dedup_exact_lines(hashed_lines), store)
        lines = first_ids.keep(hashed_lines)
        deduped_lines = _LineIdBitmap(
            _find_near_duplicate_lines(
                lines, first_ids.count(), _JaccardBounds(threshold), store
            ),
            store,
        ).drop(lines)
        line_numbers = deduped_lines.groupBy(col("place.document").alias(key_col)).agg(
            collect_list("place.line_no").alias(kept_col)
        )
        line_numbers = stored(line_numbers)
    joined = docs.withColumn(key_col, document_key()).join(
        broadcast_if_small(line_numbers), key_col, "left"
    )
    result = let(
        split("text", "\n"),
        lambda text_lines: _keep_lines(text_lines, coalesce(kept_col, array())),
    )
    columns = {
        "text": col(kept_col).text,
        "n_lines": coalesce(col(kept_col).n_lines, lit(0)),
        "n_removed": coalesce(col(kept_col).n_removed, lit(0)),
    }
    return (
        joined.withColumn(kept_col, result).withColumns(columns).drop(key_col, kept_col)
    )


class _JaccardBounds:
    """Builds integer-arithmetic SQL for the bounds that a Jaccard threshold implies for lines ``x`` and ``y``."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def suffix(self, size: str) -> str:
        """Return SQL for the suffix length: the number of a line's most common words excluded from its prefix."""
        return f"CAST(({size} * {self._part}L - 1) DIV {self._whole} AS INT)"

    def reached(self, overlap: str) -> str:
        """Return a predicate testing whether ``overlap`` shared words meet the similarity threshold."""
        return f"({overlap}) * {self._part + self._whole}L >= (x.size + y.size) * {self._part}L"

    def within_reach(self, distance: str) -> str:
        """Return a predicate testing whether a line can differ by ``distance`` words from a similar line of any size."""
        return f"{distance} * {self._part}L <= size * {self._whole - self._part}L"

    def positional_filter(self, prior_overlap: str = "0") -> str:
        """Return a predicate that bounds the overlap from the first shared word onward by the shorter remainder."""
        return self.reached(f"least(x.rest, y.rest) + {prior_overlap}")

    def bands(self, width_shift: str) -> str:
        """Return SQL for the possible size bands of the shorter of two similar lines that first match on this posting.

        Both lines therefore emit the shorter line's band. The band width is scaled by ``2 ** width_shift``.
        """
        min_size = f"{self.suffix('size')} + 1"
        max_size = (
            f"least(size, rest * {self._part + self._whole}L DIV {self._part} - size)"
        )
        width = math.log(max(self._whole / self._part, 1.25))
        first, last = (
            f"int(ln({size}) / {width}D) >> ({width_shift})"
            for size in (min_size, max_size)
        )
        return (
            f"IF(({width_shift}) < {_BAND_BITS}, sequence({first}, {last}), array(0))"
        )

    @property
    def length_filter(self) -> str:
        return f"least(x.size, y.size) * {self._whole}L >= {_LARGER} * {self._part}L"

    def signature_filter(self, all_signatures: bool = True) -> str:
        """Return a predicate on signature Hamming distance, a lower bound on differing words as each flips one bit.

        A coarse first check prunes nearly all pairs. It divides by a power of two, as a shift needs no overflow check.
        If ``all_signatures`` is false, the finer signatures apply only when both lines are long enough to have them.
        """
        full, odd, even_high, odd_high = (
            f"(x.{name} ^ y.{name})" for name in _SIGNATURES
        )
        even = f"{full} ^ {odd}"
        partitions = (
            [full],
            [even, odd],
            [even_high, f"{even} ^ {even_high}", odd_high, f"{odd} ^ {odd_high}"],
        )
        distances = (
            " + ".join(f"bit_count({bits})" for bits in parts) for parts in partitions
        )
        scaled_limit = f"(x.size + y.size) * {self._whole - self._part}L"
        shift = (self._part // max(self._whole - self._part, 1)).bit_length() - 1
        predicates = (
            [f"bit_count({full}) <= shiftright(x.size, {shift})"] if shift >= 0 else []
        )
        for distance, (_, size_cutoff) in zip(distances, _SIGNATURES.values()):
            is_missing = (
                f"NOT {all_signatures} AND least(x.size, y.size) <= {size_cutoff}"
            )
            predicates.append(
                f"({is_missing} OR ({distance}) * {self._part + self._whole}L <= {scaled_limit})"
            )
        return " AND ".join(predicates)


class _TokenFrequencyOrder:
    """A global word ordering, by frequency class and then by hash.

    Words are counted over all lines in a bounded table of hashed counters that every task reads locally, which avoids a
    shuffle join of words with their counts. A collision makes a rare word sort later, which affects only performance.
    Spark evaluates the lookup in interpreted mode for every word, so entries hold a token's precomputed high bits.
    """

    def __init__(self, lines: DataFrame, line_count: int, store: Materializer):
        spark = lines.sparkSession
        counter_bits = min(
            max(line_count.bit_length() - 2, _MIN_COUNTER_BITS), _MAX_COUNTER_BITS
        )
        self._merged = max(
            (line_count // _COMMON_ONE_IN).bit_length() - COMMON_CLASS, 0
        )
        self._counter = f"word >>> {64 - counter_bits}"
        words = _coalesce_partitions(lines.select("words"), len(lines.inputFiles()))
        counters = (
            words.selectExpr("explode_outer(words) AS word")
            .groupBy(expr(f"{self._counter} AS id"))
            .count()
        )
        frequency_class = (
            f"least(greatest(floor(log2(count)) - {self._merged}, 1L), {COMMON_CLASS}L)"
        )
        repeated_entries = counters.filter("count > 1").selectExpr(
            "id", f"{frequency_class} << {_TOKEN_BITS}"
        )
        default_entries = spark.range(2**counter_bits).selectExpr("id", "0L AS upper")
        entries = (
            default_entries.union(repeated_entries)
            .groupBy("id")
            .agg(*exprs("max(upper) AS upper"))
        )
        sorted_entries = (
            f"sort_array(collect_list(id << {_TOKEN_BITS + _CLASS_BITS} | upper))"
        )
        table_sql = f"transform({sorted_entries}, entry -> entry & {2 ** (_TOKEN_BITS + _CLASS_BITS) - 1}L) AS classes"
        self._classes = store(entries.selectExpr(table_sql))

    def class_of(self, line_count: int) -> int:
        """Return the frequency class of a word that occurs in ``line_count`` lines."""
        return min(max(line_count.bit_length() - 1 - self._merged, 1), COMMON_CLASS)

    def prefixes(
        self, lines: DataFrame, bounds: _JaccardBounds, all_signatures: bool = True
    ) -> DataFrame:
        """Compute each line's signatures and ``prefix``, the sorted tokens of its rarest words."""
        token = f"coalesce(classes[{self._counter}] | word >>> {64 - _TOKEN_BITS}, 0L)"
        sorted_tokens = f"sort_array(transform(words, word -> {token}))"
        signatures = (
            f"IF({all_signatures} OR size(words) > {size_cutoff}, "
            f"aggregate(words, 0L, (bits, word) -> IF({predicate}, bits ^ shiftleft(1L, int(word & 63)), bits)), "
            f"NULL) AS {name}"
            for name, (predicate, size_cutoff) in _SIGNATURES.items()
        )
        return lines.withColumn("classes", self._classes.scalar()).selectExpr(
            "line_id",
            "place",
            "size",
            *signatures,
            f"slice({sorted_tokens}, 1, size - {bounds.suffix('size')}) AS prefix",
        )


class _LineIdBitmap:
    """A bitmap of ``line_id`` values. Ids come in consecutive runs, so it stays small enough to broadcast."""

    _RUN, _BIT = "line_id >> 6", "shiftleft(1L, int(line_id & 63))"

    def __init__(self, ids: DataFrame, store: Materializer):
        self._masks = store(
            ids.groupBy(expr(f"{self._RUN} AS run")).agg(
                *exprs(f"bit_or({self._BIT}) AS mask")
            )
        )

    def count(self) -> int:
        return self._masks.selectExpr("coalesce(sum(bit_count(mask)), 0)").first()[0]

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``line_id`` is in the bitmap."""
        return self._where(df, listed=True)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``line_id`` is not in the bitmap."""
        return self._where(df, listed=False)

    def _where(self, df: DataFrame, listed: bool) -> DataFrame:
        joined = df.withColumn("run", expr(self._RUN)).join(
            broadcast_if_small(self._masks), "run", "left"
        )
        return joined.filter(
            f"(coalesce(mask, 0L) & {self._BIT} != 0) = {listed}"
        ).drop("run", "mask")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's id, position (``place``) and distinct word hashes (``words``), with their size and digests.

    Regex matching costs more than splitting on spaces, so whole phrases are matched, then split. Empty strings are dropped.
    """
    phrases = regexp_extract_all(lower("text"), lit(_PHRASE), 0)
    lines = explode_documents(
        docs, split(concat_ws(" ", phrases), "\n"), "line_no", "line"
    )
    word_hashes = "array_except(transform(split(line, ' '), word -> xxhash64(word)), array(xxhash64('')))"
    return lines.selectExpr(
        "struct(document, line_no) AS place", f"{word_hashes} AS words"
    ).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "*",
        "size(words) AS size",
        "xxhash64(words) AS digest",
        "xxhash64(1, words) AS second_digest",
    )


def _dedup_exact_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` of the first occurrence of each word sequence."""
    return lines.groupBy("digest", "second_digest").agg(
        *exprs("min_by(line_id, place) AS line_id")
    )


def _coalesce_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce several partitions into each task, without going below the default parallelism."""
    return df.coalesce(
        max(
            num_partitions // _PARTITIONS_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _build_postings(
    prefixes: DataFrame, tokens: str = "prefix", rest: str = "size"
) -> DataFrame:
    """Explode prefixes into one row per ``token``, where ``rest`` counts the sorted words from that token onward.

    ``tokens`` may be a slice of the prefix, in which case ``rest`` must give the value for its first token.
    """
    prefix_slices = prefixes.withColumns({"prefix": expr(tokens), "rest": expr(rest)})
    exploded = prefix_slices.selectExpr(
        "* EXCEPT (prefix)", "posexplode_outer(prefix) AS (position, token)"
    )
    postings = (
        exploded.filter("token IS NOT NULL")
        .withColumn("rest", expr("rest - position"))
        .drop("position")
    )
    # Make these columns non-nullable so that joins skip the null checks for every compared pair.
    compared_cols = ["line_id", "size", "rest", *_SIGNATURES]
    return postings.withColumns(
        {name: coalesce(name, lit(0)) for name in compared_cols}
    )


def _split_postings_by_pass(prefixes: DataFrame, num_passes: int) -> list[DataFrame]:
    """Split the postings roughly evenly across passes, excluding class 0, whose words occur in only one line.

    Each pass covers a token range, which is a contiguous slice of each sorted prefix, so it builds only its own postings.
    """
    min_token = 1 << _TOKEN_BITS
    end_token = COMMON_CLASS + 1 << _TOKEN_BITS
    if num_passes <= 1:
        return [_build_postings(prefixes).filter(f"token >= {min_token}L")]
    tokens = prefixes.selectExpr("explode_outer(prefix) AS token").filter(
        f"token >= {min_token}L"
    )
    histogram = sorted(tokens.groupBy(expr(f"token >> {_STEP_BITS}")).count().collect())
    range_starts = {0: min_token}
    cumulative_count = 0
    total = sum(count for _, count in histogram)
    for bucket, count in histogram:
        range_starts.setdefault(
            cumulative_count * num_passes // total, bucket << _STEP_BITS
        )
        cumulative_count += count

    def build_range_postings(low: int, high: int) -> DataFrame:
        prefix_tails = prefixes.withColumn(
            "onward", expr(f"filter(prefix, token -> token >= {low}L)")
        )
        range_tokens = (
            f"filter(onward, token -> token < {high}L)"
            if high < end_token
            else "onward"
        )
        return _build_postings(
            prefix_tails, range_tokens, "size - size(prefix) + size(onward)"
        ).drop("onward")

    return [
        build_range_postings(low, high)
        for low, high in pairwise([*range_starts.values(), end_token])
    ]


def _find_near_duplicate_lines(
    lines: DataFrame, line_count: int, bounds: _JaccardBounds, store: Materializer
) -> DataFrame:
    """Return the ``line_id`` of every line that is similar to an earlier one."""
    order = _TokenFrequencyOrder(lines, line_count, store)
    lines_per_pass = max(PASS_LINES, line_count / _MAX_PASSES)
    with scratch(lines.sparkSession, compact=True) as store_temp:
        prefixes = store_temp(
            order.prefixes(lines, bounds, all_signatures=False).drop("place")
        )
        candidate_ids = _LineIdBitmap(
            _find_candidate_lines(
                prefixes,
                order,
                bounds,
                math.ceil(line_count / lines_per_pass),
                store_temp,
            ),
            store,
        )
    candidate_lines, candidate_count = candidate_ids.keep(lines), candidate_ids.count()
    # Materialising a small candidate set avoids rescanning all words; a large one would duplicate the largest table.
    if candidate_count <= lines_per_pass:
        candidate_lines = store(candidate_lines)
    num_passes = max(math.ceil(candidate_count * _SUSPECT_WEIGHT / lines_per_pass), 1)
    postings_by_pass = [
        with_tiles(postings, ["token"], "line_id", TILE_POSTINGS, store)
        for postings in _split_postings_by_pass(
            store(order.prefixes(candidate_lines, bounds)), num_passes
        )
    ]
    matched_ids = store(
        _verify_pairs(
            store(_find_likely_pairs(postings_by_pass, bounds, store)),
            candidate_lines,
            bounds,
            num_passes,
            store,
        )
    )
    remaining_pairs = store(
        _find_remaining_candidate_pairs(
            postings_by_pass, _LineIdBitmap(matched_ids, store), bounds, store
        )
    )
    return matched_ids.union(
        _verify_pairs(remaining_pairs, candidate_lines, bounds, num_passes, store)
    )


def _union_sequentially(dfs: list[DataFrame], store: Materializer) -> DataFrame:
    """Union ``dfs``, materialising multiple inputs one at a time so their shuffle files are never on disk together."""
    return reduce(DataFrame.union, map(store, dfs)) if len(dfs) > 1 else dfs[0]


def _find_candidate_lines(
    prefixes: DataFrame,
    order: _TokenFrequencyOrder,
    bounds: _JaccardBounds,
    num_passes: int,
    store: Materializer,
) -> DataFrame:
    """Return the ``line_id`` of each line that may have a match. The result can contain duplicates.

    Lines with a hot key become candidates without the self-join, to avoid skew. Hot keys are found by counting postings,
    because in a large corpus most words occur in many lines, but few occur in many prefixes.
    """
    word_class = f"token >> {_TOKEN_BITS}"
    width_shift = " + ".join(
        f"int({word_class} < {order.class_of(2 ** (BANDED_CLASS + offset))})"
        for offset in _HALVED_AFTER
    )
    bands = bounds.bands(
        f"IF({word_class} >= {order.class_of(2**BANDED_CLASS)}, {width_shift}, {_BAND_BITS})"
    )
    signature_filter = bounds.signature_filter(all_signatures=False)
    pair_filter = f"{signature_filter} AND {bounds.positional_filter()} AND {bounds.length_filter}"
    join_condition = expr(f"x.key = y.key AND {pair_filter} AND x.line_id != y.line_id")

    def add_join_key(postings: DataFrame) -> DataFrame:
        banded = postings.selectExpr("*", f"explode_outer({bands}) AS band")
        return banded.selectExpr(
            "* EXCEPT (token, band)",
            f"coalesce(token << {_BAND_BITS} | band, 0L) AS key",
        )

    frequent_postings = _build_postings(prefixes).filter(
        f"{word_class} >= {order.class_of(CROWDED_POSTINGS)}"
    )
    frequent_postings = add_join_key(frequent_postings).select("line_id", "key")
    hot_keys = store(
        frequent_postings.groupBy("key")
        .count()
        .filter(f"count >= {CROWDED_POSTINGS}")
        .selectExpr("key AS crowded")
    )
    hot_keys, is_hot_key = broadcast_if_small(hot_keys), expr("key = crowded")

    def find_candidates(postings: DataFrame) -> DataFrame:
        non_skewed = add_join_key(postings).join(hot_keys, is_hot_key, "anti")
        candidate_ids = (
            non_skewed.alias("x")
            .join(non_skewed.hint("merge").alias("y"), join_condition, "semi")
            .select("line_id")
        )
        return _coalesce_partitions(
            candidate_ids, get_shuffle_partitions(candidate_ids.sparkSession)
        )

    hot_key_line_ids = frequent_postings.join(hot_keys, is_hot_key, "semi").select(
        "line_id"
    )
    return reduce(
        DataFrame.union,
        (
            store(find_candidates(postings))
            for postings in _split_postings_by_pass(prefixes, num_passes)
        ),
        hot_key_line_ids,
    )


def _find_likely_pairs(
    postings_by_pass: list[DataFrame], bounds: _JaccardBounds, store: Materializer
) -> DataFrame:
    """Pair each line with the few nearest by signature among the lines just before it in its prefix words' tiles."""
    window = "OVER (PARTITION BY token, tile ORDER BY place)"
    neighbours = ", ".join(
        f"named_struct('distance', coalesce(bit_count(bits ^ lag(bits, {offset}) {window}), 65), "
        f"'earlier_id', lag(line_id, {offset}) {window})"
        for offset in range(1, _NEIGHBOURS + 1)
    )
    nearest_by_pass = [
        postings.filter(f"size - rest < {_RAREST} + size DIV {_WORDS_PER_MEETING}")
        .selectExpr("line_id", "size", f"least({neighbours}) AS nearest")
        .filter(
            f"nearest.earlier_id IS NOT NULL AND {bounds.within_reach('nearest.distance')}"
        )
        .select("line_id", "nearest.*")
        for postings in postings_by_pass
    ]
    return take_first_n_per_group(
        _union_sequentially(nearest_by_pass, store).distinct(),
        ["line_id"],
        ["distance", "earlier_id"],
        _GUESSES,
    )


def _find_remaining_candidate_pairs(
    postings_by_pass: list[DataFrame],
    matched_ids: _LineIdBitmap,
    bounds: _JaccardBounds,
    store: Materializer,
) -> DataFrame:
    """Pair each line not in ``matched_ids`` with every earlier line that passes the filters, probing all its words' tiles.

    Signatures are not selective for very long lines, so these must match on several words. The n-th shared word of a
    similar pair passes the positional filter with a prior overlap of n - 1, unless it lies outside a prefix.
    """
    num_groups = f"least(ceil(tiles / {_GROUP_TILES}), {_MAX_GROUPS})"
    prior_overlap = f"least(x.size, y.size) DIV {_WORDS_PER_MEETING}"
    pair_filter = f"{bounds.signature_filter()} AND {bounds.positional_filter(prior_overlap)} AND {bounds.length_filter}"
    join_condition = (
        f"x.token = y.token AND x.tile = y.tile AND {pair_filter} AND y.place < x.place"
    )
    overlap_filter = f"meetings > {prior_overlap} OR {bounds.reached(f'meetings + {bounds.suffix(_LARGER)}')}"
    pair_cols = ["line_id", "earlier_id", "size", "earlier_size"]

    def count_shared_tokens(postings: DataFrame) -> DataFrame:
        probe_side = matched_ids.drop(postings).withColumn(
            "tile", expr(f"explode(sequence(0, {num_groups} - 1))")
        )
        index_side = postings.withColumn("tile", expr(f"tile % {num_groups}"))
        joined = probe_side.alias("x").join(index_side.alias("y"), expr(join_condition))
        return (
            joined.select("x.line_id", "y.line_id", "x.size", "y.size")
            .toDF(*pair_cols)
            .groupBy(*pair_cols)
            .count()
        )

    return (
        _union_sequentially(
            [count_shared_tokens(postings) for postings in postings_by_pass], store
        )
        .groupBy(*pair_cols)
        .agg(F.sum("count").alias("meetings"))
        .selectExpr("*", "struct(size) AS x", "struct(earlier_size AS size) AS y")
        .filter(overlap_filter)
        .select("line_id", "earlier_id")
    )


def _verify_pairs(
    pairs: DataFrame,
    lines: DataFrame,
    bounds: _JaccardBounds,
    num_passes: int,
    store: Materializer,
) -> DataFrame:
    """Return the ``line_id`` of the pairs whose exact Jaccard similarity meets the threshold.

    Each pass shuffles the words of only the lines its pairs reference, once for both sides. No step reuses the
    partitioning of the previous join, so Spark can split the skewed partition of a line with many candidates.
    """
    is_similar = bounds.reached("size(array_intersect(x.words, y.words))")

    def verify_pass(pass_index: int) -> DataFrame:
        # Materialise, or Spark would push the line_id filter down to one side's words and prevent shuffle reuse.
        pass_pairs = (
            store(pairs.filter(f"pmod(xxhash64(line_id), {num_passes}) = {pass_index}"))
            if num_passes > 1
            else pairs
        )
        referenced_lines = _LineIdBitmap(
            pass_pairs.selectExpr("explode(array(line_id, earlier_id)) AS line_id"),
            store,
        ).keep(lines)
        words = referenced_lines.select("line_id", "words", "size")
        with_later_words = pass_pairs.alias("pair").join(
            words.alias("x"), expr("pair.line_id = x.line_id")
        )
        with_both_words = with_later_words.join(
            words.alias("y"), expr("pair.earlier_id = y.line_id")
        )
        return with_both_words.filter(is_similar).select("pair.line_id").distinct()

    return _union_sequentially(
        [verify_pass(pass_index) for pass_index in range(num_passes)], store
    )


def _keep_lines(lines: Column, kept: Column) -> Column:
    """Rebuild the text from the lines indexed by ``kept`` and those without words, and return it with line counts."""

    def build_result(wordless_indices: Column) -> Column:
        text = array_join(
            transform(
                sort_array(concat(kept, wordless_indices)), lambda i: get(lines, i)
            ),
            "\n",
        )
        n_lines = array_size(lines) - array_size(wordless_indices)
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(kept)).alias("n_removed"),
        )

    other_indices = array_except(sequence(lit(0), array_size(lines) - 1), kept)
    return let(
        F.filter(other_indices, lambda i: ~get(lines, i).rlike(WORD)), build_result
    )
