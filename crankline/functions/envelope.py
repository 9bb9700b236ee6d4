"""The JSON envelope, `{"log": "<line>"}`, in which a bike sends each log line."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    greatest,
    is_valid_utf8,
    length,
    lit,
    replace,
    struct,
    to_json,
    transform_values,
    when,
)

from crankline.functions import strict_json

STATUS_OK = "ok"

_HEAD, _TAIL = '{"log": "', '"}'
# Printable ASCII that JSON leaves unescaped. Java matches a regex class of single characters by table lookup,
# which is twice as fast as matching ranges.
_UNESCAPED_CHARS = re.escape(
    "".join(chr(code) for code in range(0x20, 0x7F) if chr(code) not in '"\\')
)
# Fast path: nearly all lines are such text with an optional trailing newline. Slicing is far cheaper than parsing.
_PLAIN_PAYLOAD_PATTERN = (
    rf"\A{re.escape(_HEAD)}[{_UNESCAPED_CHARS}]*(?:\\n)?{re.escape(_TAIL)}\z"
)


def parse_envelope(payload: Column) -> Column:
    """Parse a payload into a struct of `status` (ok, empty, malformed or no_log) and `log` (null unless ok)."""

    def build_result(status: Column, line: Column) -> Column:
        return struct(status.alias("status"), line.alias("log"))

    def extract_log(document: Column) -> Column:
        line = strict_json.as_string(document["log"])
        return build_result(when(line.isNull(), "no_log").otherwise(STATUS_OK), line)

    text = payload.cast("string")
    size = length(payload)
    null_string = lit(None).cast("string")
    raw_line = F.substring(payload, len(_HEAD) + 1, size - len(_HEAD + _TAIL)).cast(
        "string"
    )
    parsed = when(
        is_valid_utf8(text), strict_json.parse_object(text, ["log"], extract_log)
    )
    return (
        when(payload.isNull() | (size == 0), build_result(lit("empty"), null_string))
        .when(
            text.rlike(_PLAIN_PAYLOAD_PATTERN),
            build_result(lit(STATUS_OK), replace(raw_line, lit("\\n"), lit("\n"))),
        )
        .otherwise(coalesce(parsed, build_result(lit("malformed"), null_string)))
    )


def may_contain(payload: Column, *substrings: str) -> Column:
    """Prefilter without parsing: false only if the line has none of `substrings`, which must need no JSON escaping."""
    return greatest(
        *[
            payload.cast("string").contains(substring)
            for substring in (*substrings, "\\u")
        ]
    )


def replace_log_line(payload: Column, line: Column) -> Column:
    """Replace the payload's existing log line with `line`. Other keys are preserved unless Spark cannot parse them."""
    fields = from_json(payload.cast("string"), "map<string, variant>")
    new_line = line.cast("variant")
    updated_fields = transform_values(
        fields, lambda key, value: when(key == "log", new_line).otherwise(value)
    )
    return coalesce(to_json(updated_fields), to_json(struct(line.alias("log")))).cast(
        "binary"
    )
