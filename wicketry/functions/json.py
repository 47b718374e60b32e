"""Column expressions over semi-structured (VARIANT) documents.

Every helper is a built-in Spark expression, so extraction stays inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# String leaves equal to one of these tokens are read as NULL: the empty
# string, the word null, and the two characters backslash and n.
NULL_TOKENS = ["", "null", "\\n"]

# Marker appended after a document before parsing; see ``parse_strict``.
_END_MARK = "#wicketry-end-of-record#"


def _path_literal(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def vget(col: Column | str, path: str, type_name: str = "variant") -> Column:
    """``try_variant_get``: the value at ``path`` cast to ``type_name``, NULL when
    the path is missing or the value cannot be cast."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_variant_get(c, path, type_name)


def null_tokens(c: Column, tokens: list[str] | None = None) -> Column:
    """Read a string that equals a null token as NULL."""
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def text_leaf(col: Column | str, path: str) -> Column:
    """A leaf as text with null tokens applied; numbers keep their digits."""
    return null_tokens(vget(col, path, "string"))


def int_leaf(col: Column | str, path: str) -> Column:
    """A leaf as a 64-bit integer; numeric text is coerced, tokens give NULL."""
    return vget(col, path, "bigint")


def date_leaf(col: Column | str, path: str) -> Column:
    """A leaf as a date (ISO text); anything else gives NULL."""
    return vget(col, path, "date")


def json_text(col: Column | str, path: str = "$") -> Column:
    """A subtree serialised as JSON text (NULL when absent)."""
    return F.to_json(vget(col, path, "variant"))


def is_object(col: Column | str, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to a one-field struct of variants succeeds for every object and
    fails for every other kind of value, without copying the object.
    """
    return vget(col, path, "struct<k:variant>").isNotNull()


def as_array(col: Column | str, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when it is not an array."""
    return vget(col, path, "array<variant>")


def as_object(col: Column | str, path: str = "$") -> Column:
    """The object at ``path`` as ``map<string,variant>``; NULL when not an object."""
    return vget(col, path, "map<string,variant>")


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row however often ``use`` reads it.

    Without this, Spark takes a part out of a document anew for each mention, and
    for each element where the mention is inside a lambda.
    """
    return F.get(F.transform(F.array(value), use), 0)


def wrap_for_parse(text: Column) -> Column:
    """Parse ``[text,"<mark>"]`` as a VARIANT; see ``strict_document``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))


def strict_document(wrapped: Column) -> Column:
    """The document inside a ``wrap_for_parse`` result, or NULL when the text
    was not exactly one valid JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so ``{"a":1} junk`` would pass on its own.  After wrapping, trailing
    content is either a syntax error or an extra array element, so the text is
    accepted only when the array is exactly the value and the mark.  Repeated
    keys make the parse fail, as required.
    """
    ok = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_strict(text: Column) -> Column:
    """Parse text that must hold exactly one JSON value, as a VARIANT."""
    return strict_document(wrap_for_parse(text))


def strip_bom(text: Column) -> Column:
    """Remove a leading UTF-8 byte-order mark."""
    return F.when(text.startswith("\ufeff"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def is_blank(text: Column) -> Column:
    """True for text that is empty or only white space.

    Trimmed on the left only, which stops at the first other character; trimming
    on the right would first list the places of all characters.
    """
    return F.ltrim(text, F.lit(" \t\r\n")) == F.lit("")
