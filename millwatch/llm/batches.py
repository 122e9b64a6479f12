"""Run NumPy and Arrow kernels over text columns in batches of about one megabyte."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1024 * 1024

# Takes one Arrow array for each input column and returns the values of each output column.
Kernel = Callable[..., Iterable]


class TokenizedTexts(NamedTuple):
    """Whitespace-separated tokens, dictionary-encoded so each unique token in ``distinct`` is processed only once."""

    distinct: pa.Array
    form: np.ndarray
    """Index into ``distinct`` for each token, in input order."""
    owner: np.ndarray
    """Index of the source text for each token."""


def split_words(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    is_nonempty = token_ids != pc.index(tokens.dictionary, "").as_py()
    return TokenizedTexts(
        tokens.dictionary,
        token_ids[is_nonempty].astype(np.intp),
        text_indices[is_nonempty],
    )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``SLICE_BYTES`` each. Individual texts are never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_batch_kernel(
    df: DataFrame,
    make_kernel: Callable[[], Kernel],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text`` and ``extra_cols`` by a kernel created once per task.

    No shuffle is needed, and the other columns of ``df`` never leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for row_slice in slices(batch.field(0)):
                results = zip(kernel(*batch[row_slice].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate((text, *extra_cols)))
    )
    result = arrow_udf(compute, output_schema)(inputs)
    return df.withColumns({name: result[name] for name in output_schema.names})
