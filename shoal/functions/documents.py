"""Matching schemaless documents stored as ``VARIANT`` values.

Matching rules:

* equality matches a scalar equal to the value, or an array holding an element equal to it;
* text compares exactly (case, blanks and accents count); comma-joined text is a single value;
* a number never equals text, and text never satisfies a numeric bound;
* a missing field never matches, and "present" means present and not JSON null.

Types are read with ``schema_of_variant`` so that text that looks like a number is still text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def field(doc: Column, name: str) -> Column:
    """The field ``name`` (a JSON path below the root, such as ``brands`` or ``nutriments.x``) as a
    variant; NULL when missing."""
    return F.variant_get(doc, f"$.{name}", "variant")


def is_object(line: Column, doc: Column) -> Column:
    """The JSON text ``line``, parsed as ``doc``, is an object (never NULL)."""
    # Parsed JSON text whose first non-blank character is '{' is an object.
    return F.coalesce(doc.isNotNull() & F.ltrim(line, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def is_text(value: Column) -> Column:
    """The variant holds text (never NULL)."""
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def is_number(value: Column) -> Column:
    """The variant holds a number (never NULL)."""
    return F.coalesce(F.schema_of_variant(value).rlike(_NUMERIC), F.lit(False))


def _text_in(value: Column, texts: Sequence[str]) -> Column:
    return is_text(value) & F.try_variant_get(value, "$", "string").isin(*texts)


def field_in(doc: Column, name: str, texts: Sequence[str]) -> Column:
    """The field is text equal to one of ``texts``, or an array holding such text."""
    v = field(doc, name)
    as_array = F.try_variant_get(v, "$", "array<variant>")
    scalar = _text_in(v, texts)
    in_array = F.exists(as_array, lambda e: _text_in(e, texts))
    return F.coalesce(scalar, F.lit(False)) | F.coalesce(in_array, F.lit(False))


def field_equals(doc: Column, name: str, text: str) -> Column:
    """The field is the text ``text`` or an array holding it."""
    return field_in(doc, name, [text])


def field_at_least(doc: Column, name: str, bound: float) -> Column:
    """The field is a number (not text) at least ``bound``."""
    v = field(doc, name)
    return is_number(v) & F.coalesce(F.try_variant_get(v, "$", "double") >= F.lit(bound), F.lit(False))


def field_present(doc: Column, name: str) -> Column:
    """The field is present and not JSON null."""
    v = field(doc, name)
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def field_text(doc: Column, name: str) -> Column:
    """The field as text (numbers rendered as text); NULL when missing or JSON null."""
    return F.try_variant_get(doc, f"$.{name}", "string")


def field_json(doc: Column, name: str) -> Column:
    """The field as JSON text ('null' for JSON null); NULL when missing."""
    return F.to_json(field(doc, name))


def set_field(doc: Column, name: str, value: Column) -> Column:
    """The document with top-level field ``name`` set to ``value`` (added if missing); every other
    field keeps its value and type."""
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _v: k != F.lit(name))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant"))))
