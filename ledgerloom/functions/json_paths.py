"""Typed reads of fields inside semi-structured (variant) documents.

Paths are exact and case-sensitive (``$.order_id`` does not see
``Order_ID``).  Every read is a ``try_`` form, so a value of the wrong
shape gives null instead of failing the job, and the JSON type of the value
(``schema_of_variant``) decides what counts as readable:

* text fields take a JSON string as is and a JSON number or boolean as its
  text; objects, arrays, JSON null and missing keys give null;
* whole-number fields take a JSON number with no fraction, or a string
  holding an optionally signed run of digits; ``2.5`` and ``"2.5"`` give null;
* money fields take JSON numbers only, rounded half up to the scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TAG = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def _path(field: str) -> str:
    return field if field.startswith("$") else f"$.{field}"


def value_at(doc: Column, field: str) -> Column:
    """The variant at ``field`` (null when the key is missing)."""
    return F.try_variant_get(doc, _path(field), "variant")


def json_type(doc: Column, field: str) -> Column:
    """The JSON type tag of the value at ``field``, e.g. ``STRING`` or ``OBJECT<...>``."""
    return F.schema_of_variant(value_at(doc, field))


def text_field(doc: Column, field: str) -> Column:
    """A scalar field as text; objects, arrays, JSON null and missing keys give null."""
    tag = json_type(doc, field)
    scalar = ~(tag.startswith("OBJECT") | tag.startswith("ARRAY") | (tag == "VOID"))
    return F.when(scalar, F.try_variant_get(doc, _path(field), "string"))


def int_field(doc: Column, field: str) -> Column:
    """A whole JSON number, or the text of an integer, as an int; else null."""
    tag = json_type(doc, field)
    text = F.try_variant_get(doc, _path(field), "string")
    number = F.try_variant_get(doc, _path(field), "decimal(38,9)")
    from_text = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    from_number = F.when(number == F.floor(number), number.try_cast("int"))
    return (F.when(tag == "STRING", from_text)
            .when(tag.rlike(_NUMERIC_TAG), from_number))


def money_field(doc: Column, field: str, precision: int = 12, scale: int = 2) -> Column:
    """A JSON number as ``decimal(precision, scale)``, rounded half up; text gives null."""
    tag = json_type(doc, field)
    return F.when(tag.rlike(_NUMERIC_TAG),
                  F.try_variant_get(doc, _path(field), f"decimal({precision},{scale})"))


def array_at(doc: Column, field: str) -> Column:
    """The array at ``field`` as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(doc, _path(field), "array<variant>")
