"""Parse JSON documents that may contain type mismatches at any nesting level.

`from_json` is the fastest way to apply a schema, but it rejects an entire array when one element
has the wrong type. It therefore handles the valid documents, and only rejected ones are reparsed
as a VARIANT, whose cast turns each mismatched value into null and preserves the rest.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from recordlake.functions.expressions import ColumnOrName, as_column, null_unless, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "rejected",
}

# Matches through the next number outside a string that has a decimal point but no exponent.
_NEXT_PLAIN_DECIMAL_PATTERN = (
    r'\G(?:"(?:[^"\\]++|\\.)*+"|[^".]++|\.[0-9]++[eE])*+\.[0-9]++'
)

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Numbers that Java would reformat (captured without trailing zeros), and a cheap prefilter that
# rules out almost all documents that contain none.
_REFORMATTED_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?[eE][-+]?[0-9]++"
    r"|-?(?:[1-9][0-9]{7,}+\.[0-9]|0\.0{3,}+[1-9])[0-9]*?)0*+(?=\s*+[,\]}])"
)
_REFORMATTED_NUMBER_PREFILTER = r"[:,\[]\s*+-?(?:0\.000|[0-9]{8,}+\.|[0-9][0-9.]*+[eE])"

# The VARIANT parser rejects strings of many millions of characters, so strings above this size
# are replaced with placeholders before parsing and restored afterwards.
_LONG_STRING_BYTES = 1 << 20

# The VARIANT types of numbers written with a decimal point or an exponent. Integers are BIGINT,
# or a DECIMAL of at least 19 digits.
_FRACTIONAL_TYPE_PATTERN = (
    r"^(?:DOUBLE|DECIMAL\((?:1[0-8]|[0-9]),0\)|DECIMAL\([0-9]+,[1-9])"
)
_DECIMAL_FORMAT = "0.0" + "#" * 37


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse `text` into a struct of `fields`, or null unless it is exactly one JSON object.

    A value that does not match a declared struct or array type becomes null. A number in a
    string field is read as text.

    Spark's parsers ignore any content after the first value. To detect it, the text is parsed in
    an array between two sentinels that hold its hash, both of which must be read back intact.
    """
    digest = xxhash64(text)
    sentinel = concat(lit('{"_seal":'), digest.cast("string"), lit("}"))
    body = _preserve_number_literals(as_column(text), fields)
    wrapped = concat(
        lit('{"list":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    schema = f"array<struct<{fields}, _seal: bigint>>"

    def parse_strict(document: Column) -> Column:
        parsed = from_json(
            document, f"list {schema}, rejected string", _STRICT_JSON_OPTIONS
        )
        return null_unless(parsed, lambda result: result.rejected.isNull())["list"]

    def parse_with_fallback(document: Column) -> Column:
        return coalesce(
            parse_strict(document), _parse_permissive(document, schema, parse_strict)
        )

    def has_valid_sentinels(parsed: Column) -> Column:
        return (get(parsed, 0)["_seal"] == digest) & (get(parsed, 2)["_seal"] == digest)

    return get(null_unless(let(wrapped, parse_with_fallback), has_valid_sentinels), 1)


def flatten_nested_arrays(objects: Column, *array_fields: str) -> Column:
    """Flatten an array of structs along a path of nested array fields, keeping document order.

    Missing arrays are treated as empty, so the result is never null.
    """
    for name in array_fields:
        objects = flatten(array_compact(objects[name]))
    return coalesce(objects, array())


def variant_to_text(leaf: Column) -> Column:
    """Convert a variant to a string, preserving strings and integers as written.

    Other numbers use their shortest form with at least one decimal place. This keeps 10 and 10.0
    distinct, which a plain cast does not guarantee.
    """
    number = leaf.try_cast("double")
    formatted = call_function("format_number", number, lit(_DECIMAL_FORMAT))
    is_fractional = schema_of_variant(leaf).rlike(_FRACTIONAL_TYPE_PATTERN)
    return when(is_fractional, formatted).otherwise(leaf.try_cast("string"))


def leaf_number(leaf: Column) -> Column:
    """Cast a numeric variant to double. Anything else, including the string "7.5", is null."""
    is_number = schema_of_variant(leaf).rlike("^(?:BIGINT|DOUBLE|DECIMAL)")
    return when(is_number, leaf.try_cast("double"))


def variant_as_type(leaf: Column, data_type: str) -> Column:
    """Return a variant's value if its type is `data_type` ('string' or 'bigint'), else null."""
    return when(schema_of_variant(leaf) == data_type.upper(), leaf.try_cast(data_type))


def _preserve_number_literals(text: Column, fields: str) -> Column:
    """Quote numbers that would otherwise be reformatted like `1.0E7`, except in variant fields."""
    variant_fields = "|".join(sorted(set(re.findall(r"(\w+): variant", fields))))
    skip_pattern = rf'"(?:{variant_fields})"\s*+:\s*+[-+.0-9eE]++|{_JSON_STRING_PATTERN}|[^"0-9-]++'
    next_number_pattern = rf"\G((?:{skip_pattern}|(?!{_REFORMATTED_NUMBER_PATTERN})[-+.0-9eE]++)*+){_REFORMATTED_NUMBER_PATTERN}"
    quoted = regexp_replace(text, next_number_pattern, '$1"$3"')
    return when(text.rlike(_REFORMATTED_NUMBER_PREFILTER), quoted).otherwise(text)


def _parse_permissive(
    document: Column, schema: str, parse_strict: Callable[[Column], Column]
) -> Column:
    """Parse a document's `list` field, turning type mismatches into nulls.

    Very long strings are first replaced with their hashes. They are then restored in the
    serialized result, which now conforms to the schema and can be read with `parse_strict`.
    """

    def make_placeholder(string: Column) -> Column:
        return concat(lit('"'), sha2(string, 256), lit('"'))

    def parse(long_strings: Column) -> Column:
        def restore_strings(parsed: Column) -> Column:
            valid_json = to_json(struct(parsed.alias("list")))
            restored = aggregate(
                long_strings,
                valid_json,
                lambda acc, x: replace(acc, make_placeholder(x), x),
            )
            return when(size(long_strings) == 0, parsed).otherwise(
                parse_strict(restored)
            )

        shortened = aggregate(
            long_strings, document, lambda acc, x: replace(acc, x, make_placeholder(x))
        )
        # VARIANT normalizes 5.0 to 5. Adding an exponent makes it a double, which keeps the ".0".
        with_exponents = regexp_replace(shortened, _NEXT_PLAIN_DECIMAL_PATTERN, "$0e0")
        return let(
            try_variant_get(try_parse_json(with_exponents), "$.list", schema),
            restore_strings,
        )

    def is_long(text: Column) -> Column:
        return octet_length(text) > _LONG_STRING_BYTES

    strings = when(
        is_long(document), regexp_extract_all(document, lit(_JSON_STRING_PATTERN), 0)
    )
    return let(F.filter(flatten_nested_arrays(strings), is_long), parse)
