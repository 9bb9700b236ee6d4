"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    split,
    transform,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(or_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to a lowercase `base_name` until it matches no column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so downstream filters do not re-evaluate it. `name` must be unused."""
    return df.select("*", explode(array(value)).alias(name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, replacing any columns with the same names."""
    tmp_col = unique_column_name(df, "record")
    tmp = with_column_once(df, tmp_col, struct_col)
    return tmp.withColumns(
        {name: col(tmp_col)[name] for name in tmp.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
