"""Strict JSON parsing and canonical JSON serialization.

Spark's parsers ignore trailing content after the first value. To detect it without a second pass,
the text is parsed as the first element of an array, followed by a sentinel containing the text's
hash. The sentinel is the second element only if the text is exactly one JSON value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Control characters with no two-character escape whose hex code contains a letter.
_CONTROL_CODES_WITH_HEX_LETTERS = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)
# Patterns for any JSON string, and for JSON integers guaranteed to fit in 32 bits.
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_LITERALS = {
    "STRING": f'"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"',
    "INT": "(?:0|-?[1-9][0-9]{0,8})",
}


def _wrap_with_sentinel(json_col: str) -> Column:
    sentinel = F.xxhash64(json_col).cast("string")
    return F.concat(F.lit("["), json_col, F.lit(',{"seal":'), sentinel, F.lit("}]"))


def is_canonical_json(json_col: str, field_types: Mapping[str, str]) -> Column:
    """Check for compact JSON with exactly these keys, in order, each of its given type or null."""
    members = ",".join(
        f'"{key}":(?:{_LITERALS[dtype]}|null)' for key, dtype in field_types.items()
    )
    return F.coalesce(F.col(json_col).rlike(rf"\A\{{{members}\}}\z"), F.lit(False))


def parse_canonical_json(json_col: str, field_types: Mapping[str, str]) -> Column:
    """Parse `json_col` into a struct if it passes `is_canonical_json`, else return null.

    Validating the format up front is faster than inspecting each value's type after parsing.
    """
    schema = ", ".join(f"`{key}` {dtype}" for key, dtype in field_types.items())
    return F.when(
        is_canonical_json(json_col, field_types), F.from_json(json_col, schema)
    )


def with_typed_object(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse `json_col` into a struct column with the given `schema`; null for invalid JSON."""
    parsed = F.from_json(
        _wrap_with_sentinel(json_col),
        f"ARRAY<STRUCT<{schema}, seal BIGINT>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = F.get(output_col, 1)["seal"] == F.xxhash64(json_col)
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_single_value, F.get(output_col, 0))
    )


def with_untyped_object(
    df: DataFrame, output_col: str, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Extract `keys` from the JSON object in `json_col` into a struct column of variants.

    The struct is null unless the text is a single object with no duplicate keys.
    """
    fields = ", ".join(f"`{key}` VARIANT" for key in keys)
    is_single_value = F.try_variant_get(
        output_col, "$[1].seal", "bigint"
    ) == F.xxhash64(json_col)
    return df.withColumn(
        output_col, F.try_parse_json(_wrap_with_sentinel(json_col))
    ).withColumn(
        output_col,
        F.when(
            is_single_value, F.try_variant_get(output_col, "$[0]", f"STRUCT<{fields}>")
        ),
    )


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, else return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a variant to int if it is a 32-bit JSON integer, else return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_lenient_integer(value: Column) -> Column:
    """Like `as_integer`, but truncate fractional values and accept integer strings."""
    dtype = F.schema_of_variant(value)
    is_numeric = F.when(
        dtype == "STRING", value.try_cast("string").rlike(r"\A[+-]?[0-9]+\z")
    )
    return F.when(is_numeric.otherwise(dtype != "BOOLEAN"), value.try_cast("int"))


def with_pushdown_barrier(*columns: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It does not push filters through a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def to_json_text(value: Column) -> Column:
    """Serialize `value` as compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def lower_hex_escapes(json_col: str) -> Column:
    """Lowercase the `\\u00XX` escapes in a JSON column to match browser output."""
    # Mask escaped backslashes with a raw control character, which JSON text cannot contain.
    backslash = F.lit("\\\\")
    placeholder = F.lit("\x01")
    normalized = F.replace(json_col, backslash, placeholder)
    for code in _CONTROL_CODES_WITH_HEX_LETTERS:
        normalized = F.replace(
            normalized, F.lit(f"\\u{code:04X}"), F.lit(f"\\u{code:04x}")
        )
    normalized = F.replace(normalized, placeholder, backslash)
    return F.when(F.contains(json_col, F.lit("\\u00")), normalized).otherwise(
        F.col(json_col)
    )
