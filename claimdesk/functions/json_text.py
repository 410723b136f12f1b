"""Split JSON text into records without dropping any or accepting malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_json_records(body: Column) -> Column:
    """Split a JSON array of objects, or a single object, into one string per object. Other input returns null.

    ``body`` must have no leading ``JSON_WHITESPACE``. Spark's parser stops after the first value and ignores
    trailing content, so the text is wrapped in an outer array that ends with a sentinel derived from its hash.
    The text was fully parsed only if the parser finds that sentinel immediately after it.
    """
    is_array = body.startswith("[")
    sentinel = concat(lit('{"mark":'), xxhash64(body).cast("string"), lit("}"))
    json_array = when(is_array, body).otherwise(concat(lit("["), body, lit("]")))
    wrapped = concat(lit("["), json_array, lit(",["), sentinel, lit("]]"))
    # A string schema can't distinguish an object from a string containing one, so parse again as structs, skipping fields.
    objects = get(
        from_json(wrapped, "array<array<struct<_: string>>>", _STRICT_JSON_OPTIONS), 0
    )

    def extract_if_valid(parsed: Column) -> Column:
        records = get(parsed, 0)
        is_complete = (get(parsed, 1) == array(sentinel)) & (
            is_array | (size(records) == 1)
        )
        return when(is_complete & forall(objects, isnotnull), records)

    return get(
        transform(
            array(from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)),
            extract_if_valid,
        ),
        0,
    )
