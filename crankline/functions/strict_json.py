"""Strict parsing of untrusted JSON.

By default `from_json` ignores text after the first value, accepts single quotes and `NaN`, and coerces any
value when the schema asks for a string. Here both malformed documents and values of the wrong type
yield null.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    size,
    transform,
    when,
)

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_seal"


def parse_object(
    text: Column, keys: Iterable[str], build_result: Callable[[Column], Column]
) -> Column:
    """Return `build_result(object)` if `text` is exactly one JSON object, else null. `object[key]` is a variant.

    The text is parsed as the first element of an array whose second element is a sentinel holding the text's
    SHA-256 digest. The sentinel is only parsed as the second element if nothing follows the object, and the
    input cannot forge it, since it would have to contain its own digest.
    """
    digest = sha2(text, 256)
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"'), digest, lit('"}]')
    )
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    parsed = from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, {_SENTINEL_KEY}: string>>",
        _STRICT_OPTIONS,
    )

    def validate_and_build(elements: Column) -> Column:
        document = get(elements, 0)
        is_valid = (
            (size(elements) == 2)
            & (get(elements, 1)[_SENTINEL_KEY] == digest)
            & document.isNotNull()
        )
        return when(is_valid, build_result(document))

    # Binding the parse to a lambda argument evaluates it once, however many keys `build_result` reads.
    return get(transform(array(parsed), validate_and_build), 0)


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_number(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.cast("double")
    )
