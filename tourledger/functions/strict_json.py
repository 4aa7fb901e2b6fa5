"""Strict, standards-compliant JSON parsing that preserves field types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourledger.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_UNREADABLE_PLACEHOLDER = '{"unreadable": true}'

# False, null, zero and empty values, as serialized by Spark.
_FALSY = ("false", "null", "0", "0.0", "-0.0", '""', "[]", "{}")


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON object; false for null.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array
    with its own digest as a sentinel second element. The sentinel is reached only if the text is well-formed.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    trailing = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return F.when(
        as_column(text).rlike(r"^[ \t\r\n]*\{"), trailing.eqNullSafe(F.array(digest))
    ).otherwise(False)


def _parse_string_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    return F.from_json(
        text, ", ".join(f"{name} string" for name in names), _STRICT_JSON_OPTIONS
    )


def parse_json_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse the named fields of a JSON object into a struct of variants, for use with the typed accessors below.

    For duplicate keys, the last value is used. A variant can't hold a value with nested duplicate keys, and
    Spark silently skips it. Fields are also parsed as strings to detect this and substitute a placeholder.
    """

    def resolve_field(variant: Column, raw: Column) -> Column:
        is_skipped = (
            raw.rlike(r"^[{\[]")
            & F.try_parse_json(raw).isNull()
            & ~as_string(variant).eqNullSafe(raw)
        )
        return F.when(is_skipped, F.parse_json(F.lit(_UNREADABLE_PLACEHOLDER))).when(
            raw.isNotNull(), variant
        )

    variants = F.from_json(
        text, ", ".join(f"{name} variant" for name in names), _STRICT_JSON_OPTIONS
    )
    return F.zip_with(
        F.array(variants),
        F.array(_parse_string_fields(text, names)),
        lambda typed, raw: F.struct(
            *(resolve_field(typed[name], raw[name]).alias(name) for name in names)
        ),
    )[0]


def get_object_json(text: ColumnOrName, name: str) -> Column:
    """Return a nested object's JSON string for use with `parse_json_fields`; null if the field isn't an object."""
    is_object = F.schema_of_variant(parse_json_fields(text, [name])[name]).startswith(
        "OBJECT"
    )
    return F.when(is_object, _parse_string_fields(text, [name])[name])


def _cast_if_type(variant: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(variant) == sql_type, variant.try_cast(sql_type))


def as_integer(variant: Column) -> Column:
    """Return the value as a bigint if it is a number without a fraction or exponent, else null."""
    return _cast_if_type(variant, "BIGINT")


def as_string(variant: Column) -> Column:
    """Return the value if it is a string, else null."""
    return _cast_if_type(variant, "STRING")


def as_strings(variant: Column) -> Column:
    """Return the value if it is an array of nullable strings with at least one non-null element, else null."""
    return _cast_if_type(variant, "ARRAY<STRING>")


def is_missing(variant: Column) -> Column:
    """Check whether the field is absent or JSON null."""
    return variant.isNull()


def is_truthy(variant: Column) -> Column:
    """Check whether the field is present and not false, JSON null, zero or empty."""
    return F.coalesce(~F.to_json(variant).isin(*_FALSY), F.lit(False))


def to_json_with_nulls(value: ColumnOrName) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
