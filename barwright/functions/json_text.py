"""Strict JSON decoding that runs entirely in the JVM.

`from_json` is fast but lenient: it ignores anything after the first value, and one mistyped
element can null an entire array. The fast path therefore runs `from_json` on an envelope that
exposes trailing text. Only the rare rows that fail are reparsed as a VARIANT, whose fields can
be validated individually.

The envelope holds a two-element array: the input text followed by a sentinel. The array's key
and the sentinel contain a random nonce, so no input can close the array or the envelope early
and still appear valid.
"""

import json
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from barwright.functions.numbers import is_false_or_null
from barwright.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "stumbled",
}
# `from_json` keeps the last value of a duplicate key. VARIANT rejects duplicates unless this is set.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Spark's cast also accepts `NaN`, `0x1p3`, `1d` and padded strings. Rejecting any character that
# matches this pattern restricts it to decimal numbers.
_NON_DECIMAL_PATTERN = "[^0-9.eE+-]"
# Matches the parser's string form of a non-string value. Numbers that overflow come out quoted.
_NON_STRING_JSON_PATTERN = r'^(?:[\[{"]|(?:true|false|[0-9.eE+-]+|-?Infinity)$)'

# The VARIANT types accepted for each Spark type. Quoted numbers are not accepted as numeric.
_VARIANT_TYPE_PATTERNS = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "long": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def decode(
    rows: DataFrame,
    wire_type: DataType,
    from_variant: Callable[[Column], Column],
    *,
    named_as: DataType | None = None,
    doubtful: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse the `value` column as `wire_type` into a new `doc` column.

    `doc` is null unless `value` is exactly one complete JSON value. `from_variant` is the fallback
    that builds the same value from a VARIANT, with nulls for mistyped fields. It is also used for
    parsed values that match the `doubtful` predicate. `named_as` renames fields by position, which
    is the only way to distinguish keys that differ only in case.

    Duplicate keys resolve to their last value. To support this, the function enables
    `spark.sql.variant.allowDuplicateKeys` on the session.
    """
    rows.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    nonce = secrets.randbits(62)
    output_type = named_as or wire_type
    key = f"docs{nonce}"
    sentinel = _build_nested_value(wire_type, nonce)
    envelope = F.concat(
        F.lit(f'{{"{key}":['), "value", F.lit(f",{json.dumps(sentinel)}]}}")
    )
    envelope_type = build_schema(**{key: ArrayType(wire_type)}, stumbled=TEXT)

    fast_result = F.col("_quick")
    payload, trailer = (
        F.get(fast_result[key], index).cast(output_type) for index in (0, 1)
    )
    fast_path_ok = fast_result["stumbled"].isNull() & (
        _extract_first_leaf(output_type, trailer) == str(nonce)
    )
    if doubtful is not None:
        fast_path_ok &= ~doubtful(payload)

    variant = F.col("_slow")
    variant_trailer = F.try_variant_get(variant, f"$.{key}[1]", "variant")
    has_sentinel = F.to_json(variant_trailer) == json.dumps(
        sentinel, separators=(",", ":")
    )
    doc = F.when(fast_path_ok, payload).when(
        has_sentinel, from_variant(F.try_variant_get(variant, f"$.{key}[0]", "variant"))
    )
    parsed_df = rows.withColumn(
        "_quick", F.from_json(envelope, envelope_type, _STRICT_JSON_OPTIONS)
    ).withColumn(
        "_slow", F.when(is_false_or_null(fast_path_ok), F.try_parse_json(envelope))
    )
    return with_pushdown_barrier(parsed_df, doc=doc).drop("_quick", "_slow")


def _build_nested_value(data_type: DataType, leaf: int):
    """Build the minimal JSON value of `data_type` that has `leaf` as its first leaf."""
    if isinstance(data_type, ArrayType):
        return [_build_nested_value(data_type.elementType, leaf)]
    if isinstance(data_type, StructType):
        return {data_type[0].name: _build_nested_value(data_type[0].dataType, leaf)}
    return leaf


def _extract_first_leaf(data_type: DataType, value: Column) -> Column:
    """Return the first leaf of a nested value, cast to string."""
    if isinstance(data_type, ArrayType):
        return _extract_first_leaf(data_type.elementType, F.get(value, 0))
    if isinstance(data_type, StructType):
        return _extract_first_leaf(data_type[0].dataType, value[data_type[0].name])
    return value.cast("string")


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that stops downstream filters from recomputing them.

    Predicate pushdown inlines a projection's expressions into the filter, but it cannot do so
    through a generator.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, F.inline(F.array(fields)))


def is_object(variant: Column) -> Column:
    """Check whether a VARIANT holds a JSON object."""
    return F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()


def get_typed_field(variant: Column, key: str, type_name: str) -> Column:
    """Return the field `key` if its JSON type matches `type_name`, otherwise null."""
    actual_type = F.schema_of_variant(F.try_variant_get(variant, f"$.{key}", "variant"))
    return F.when(
        actual_type.rlike(_VARIANT_TYPE_PATTERNS[type_name]),
        F.try_variant_get(variant, f"$.{key}", type_name),
    )


def maybe_unquoted(text: Column) -> Column:
    """Check whether a parsed string could have been a JSON number, boolean, array or object.

    `from_json` silently coerces those to strings, so only a VARIANT reveals the original type.
    """
    return text.rlike(_NON_STRING_JSON_PATTERN).eqNullSafe(True)


def get_field_as_string(variant: Column, key: str) -> Column:
    """Return the field `key` as a string, regardless of its JSON type."""
    return F.try_variant_get(variant, f"$.{key}", "string")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other input."""
    return F.when(~text.rlike(_NON_DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal_array(strings: Column) -> Column:
    """Parse an array of decimal strings as doubles. Invalid input nulls the array or an element."""
    return F.when(
        ~F.array_join(strings, "").rlike(_NON_DECIMAL_PATTERN),
        strings.try_cast("array<double>"),
    )
