"""Strict JSON object parsing. Spark's default parsing is too permissive for an audit."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    from_json,
    get,
    md5,
    schema_of_variant,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse the text into a struct, or return null unless it is exactly one valid JSON object matching `schema_ddl`.

    Spark stops parsing after the first value and would miss trailing content. To detect it, the text is wrapped in
    an array between two sentinels. They are derived from the text's own hash, so the input cannot forge them.
    """
    sentinel = md5(text)
    wrapped = format_string(
        '{"items":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}', sentinel, text
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{schema_ddl}, _seal string>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(document: Column) -> Column:
        leading, payload, trailing = (
            get(document["items"], index) for index in range(3)
        )
        is_valid = (
            document["unreadable"].isNull()
            & (leading["_seal"] == sentinel)
            & (trailing["_seal"] == sentinel)
        )
        return when(is_valid, payload.dropFields("_seal"))

    return transform(array(parsed), extract_payload)[0]


def string_value(value: Column) -> Column:
    """Return the value of a variant that holds a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
