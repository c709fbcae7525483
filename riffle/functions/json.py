"""Typed access to JSON message bodies.

Message bodies are dirty: empty payloads, truncated text, the literal ``null``,
quoted numbers and bare ``NaN`` tokens.  Two native parsers cover this:

* ``from_json`` with a fixed schema gives the *values*; it keeps bare ``NaN``.
* the variant parser gives the exact JSON *kind* of every value (string,
  integer, number, boolean, object, array, null) and rejects any malformed
  document.  It does not accept bare ``NaN``/``Infinity`` tokens, so those are
  replaced by an ordinary number before kind checks only.

A field's typed value is its ``from_json`` value when its kind fits, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.schema import FEATURES

# Bare non-finite number tokens in value position (after ':' '[' or ','); the
# named group keeps the separator and any spaces before the token.
_BARE_NON_FINITE = r"(?<sep>[:\[,]\s*)-?(?:NaN|Infinity)(?=\s*[,\]\}])"
_REPLACEMENT = "${sep}0.5"

KIND_STRING = "string"
KIND_INTEGER = "integer"
KIND_NUMBER = "number"
KIND_BOOLEAN = "boolean"
KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_NULL = "null"


def body_text(value: Column) -> Column:
    """Message payload bytes as text."""
    return value.cast("string")


def is_empty(value: Column) -> Column:
    return value.isNull() | (F.length(value) == 0)


def without_non_finite(text: Column) -> Column:
    """The text with bare NaN/Infinity tokens replaced by 0.5, for kind checks only.

    The regular expression runs only on the few texts that contain such a word.
    """
    suspect = text.contains("NaN") | text.contains("Infinity")
    return F.when(suspect, F.regexp_replace(text, _BARE_NON_FINITE, _REPLACEMENT)).otherwise(text)


def parse_variant(text: Column) -> Column:
    """Variant of a JSON document, or null when it is not well-formed JSON.

    The parser ignores what follows a document. Inside an array and inside an
    object, nothing but a single document leaves both well-formed.
    """
    plain = without_non_finite(text)
    listed = F.try_parse_json(F.concat(F.lit("["), plain, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), plain, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(held, "$.v", "variant"))


def is_object(text: Column, variant: Column) -> Column:
    """True for a well-formed, valid UTF-8 JSON object."""
    return (
        variant.isNotNull()
        & F.regexp_like(text, F.lit(r"^\s*\{"))
        & F.is_valid_utf8(text)
    )


def kind_of_schema(schema: Column) -> Column:
    """Map a variant schema string to a JSON value kind."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", KIND_NULL)
        .when(schema == "STRING", KIND_STRING)
        .when(schema == "BOOLEAN", KIND_BOOLEAN)
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), KIND_INTEGER)
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), KIND_NUMBER)
        .when(schema.startswith("OBJECT"), KIND_OBJECT)
        .when(schema.startswith("ARRAY"), KIND_ARRAY)
        .otherwise(KIND_STRING)
    )


def field_kind(variant: Column, field: str) -> Column:
    """JSON kind of a top-level field; null when the field is absent."""
    sub = F.variant_get(variant, f"$.{field}", "variant")
    return kind_of_schema(F.schema_of_variant(sub))


def value_kind(variant: Column) -> Column:
    return kind_of_schema(F.schema_of_variant(variant))


def is_number_kind(kind: Column) -> Column:
    return kind.isin(KIND_INTEGER, KIND_NUMBER)


def field_schema(strings=(), numbers=(), integers=()) -> T.StructType:
    """The ``from_json`` schema reading the named top-level fields."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in strings]
        + [T.StructField(f, T.DoubleType()) for f in numbers]
        + [T.StructField(f, T.LongType()) for f in integers]
    )


def typed_fields(
    parsed: Column,
    variant: Column,
    strings: list[str] = (),
    numbers: list[str] = (),
    integers: list[str] = (),
) -> list[Column]:
    """Columns for the named top-level fields, null unless the JSON kind fits.

    ``parsed`` is ``from_json`` of the text with ``field_schema`` of the same
    names.  ``strings`` must be JSON strings, ``numbers`` any JSON number
    (bare NaN included; quoted numbers give null), ``integers`` JSON integers
    that fit 64 bits.

    ``from_json`` already gives null for a quoted, boolean or nested value
    read as a number, and for anything but an integer token read as bigint;
    only strings (which it also makes from numbers) and quoted NaN/Infinity
    need the exact kind from the variant.
    """
    cols = []
    for f in strings:
        cols.append(F.when(field_kind(variant, f) == KIND_STRING, parsed[f]).alias(f))
    for f in numbers:
        x = parsed[f]
        plain = ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
        cols.append(F.when(plain | is_number_kind(field_kind(variant, f)), x).alias(f))
    for f in integers:
        cols.append(parsed[f].alias(f))
    return cols


def evaluate_once(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Add ``cols``, each computed exactly once per row.

    They are produced by a one-element ``inline``, so the optimizer cannot
    copy their (costly) expressions into later filters or into every use of
    a field; parsing a message twice per field would otherwise be the plan.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def to_json_message(*cols: Column | str) -> Column:
    """One JSON object per row; nulls written out, times in UTC microseconds.

    Features that are not finite are written as bare tokens, as the decoder reads
    them, and not as text.
    """
    message = F.to_json(
        F.struct(*cols),
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timeZone": "UTC",
        },
    )
    quoted = rf'"({"|".join(FEATURES)}|mode)":"(NaN|-?Infinity)"'
    return F.when(message.rlike(quoted), F.regexp_replace(message, quoted, '"$1":$2')).otherwise(message)
