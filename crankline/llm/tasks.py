"""Shared helpers for operators that run Python on the executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from crankline.llm.columns import or_empty
from crankline.session import with_defaults

# By default, Spark allows 10,000 documents of any length per batch, and each is copied several times.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless already configured, and return `df`."""
    with_defaults(df.sparkSession, _ARROW_DEFAULTS)
    return df


def sanitize_utf8(text: str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 (which Spark accepts but Python cannot decode) with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def unpack_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets, such that list i is `values[offsets[i]:offsets[i + 1]]`."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def pack_lists(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    )
