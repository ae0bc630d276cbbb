"""JSON checks and typed reads on Spark's VARIANT type.

Everything here returns Column expressions that run inside the JVM, so they
stay in whole-stage code generation.  A plain cast is too lenient for the
report format (``true`` casts to 1 and ``" 7"`` to 7), so each typed read first
checks the JSON type of the value.
"""

from __future__ import annotations

import urllib.parse
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space (RFC 8259): space, tab, line feed, carriage return.
_WS = "[ \\t\\r\\n]"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
_NUMERIC_TEXT = "^[ \\t\\r\\n]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[ \\t\\r\\n]*$"

# A JSON integer literal is stored as an integral type unless it needs more
# than 64 bits; then it is DECIMAL(p,0) with p of 19 or more.  A literal with
# a zero fraction (``1.0``) is stored as a narrow DECIMAL(p,0), so a narrow
# one is not an integer literal.
_WIDE_INTEGER = "^DECIMAL\\((19|[2-9][0-9]),0\\)$"

# Kinds reported for JSON values by profiling jobs.
KINDS = ("array", "boolean", "integer", "number", "object", "string")


def parse_value(text: Column) -> Column:
    """Parse text that must hold exactly one JSON value of any kind; NULL otherwise.

    The parser stops at the end of the first value, so the text is read as the
    only element of an array and as the only member of an object; text after
    the value breaks one of the two.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(element, "$", "array<variant>")) == 1
    return F.when(single & member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))


def parse_document(text: Column) -> Column:
    """Parse text that must hold exactly one JSON object; NULL otherwise.

    ``try_parse_json`` is strict RFC 8259 and rejects repeated keys at any
    depth, but it stops at the end of the first value and ignores what
    follows.  Parsing ``[text]`` instead makes most trailing text an error
    and shows a second value as a second element.  The one case that still
    slips through is an object followed by ``]``; such text is parsed once
    more as a member value, where a stray ``]`` is an error.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    starts_object = text.rlike("^" + _WS + "*\\{")
    maybe_closed_early = text.rlike("\\}" + _WS + "*\\]")
    member_ok = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    ok = first.isNotNull() & single & starts_object & (~maybe_closed_early | member_ok)
    return F.when(ok, first)


def type_name(v: Column) -> Column:
    """Spark's type name for a variant value (``BIGINT``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def _t(v: Column, t: Column | None) -> Column:
    return type_name(v) if t is None else t


def _kind_of_type(t: Column) -> Column:
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.isin(*_INTEGRAL) | t.rlike(_WIDE_INTEGER), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def kind(v: Column, t: Column | None = None) -> Column:
    """JSON kind of a variant: null, string, integer, number, boolean, object, array.

    ``integer`` is a number written without fraction or exponent.  SQL NULL
    (an absent value) gives SQL NULL.  ``t`` may pass a precomputed
    :func:`type_name` of ``v``; without it, objects are recognised by the
    cheap test of :func:`is_object` and only other values are typed.
    """
    if t is not None:
        return _kind_of_type(t)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(is_object(v), "object").otherwise(
        _kind_of_type(type_name(v)))


def is_object(v: Column, t: Column | None = None) -> Column:
    """True for a JSON object.  Without ``t`` the test is a cast to an empty
    struct, which succeeds only for objects and reads none of their members
    (typing a whole object would build its full schema)."""
    if t is None:
        return F.try_variant_get(v, "$", "struct<>").isNotNull()
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def is_json_null(v: Column, t: Column | None = None) -> Column:
    return F.coalesce(_t(v, t) == "VOID", F.lit(False))


def is_present(v: Column, t: Column | None = None) -> Column:
    """Present and not JSON null."""
    return F.coalesce(_t(v, t) != "VOID", F.lit(False))


def _numeric(t: Column) -> Column:
    return t.isin(*_INTEGRAL) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def strict_int(v: Column, sql_type: str = "int", t: Column | None = None) -> Column:
    """Read a valid integer, or NULL.

    A valid integer is a JSON number truncated toward zero, or a JSON string
    of an optional sign and ASCII digits, fitting ``sql_type``.  Booleans,
    other strings, objects and arrays are not integers.
    """
    t = _t(v, t)
    digits = (t == "STRING") & F.try_variant_get(v, "$", "string").rlike(_SIGNED_DIGITS)
    return F.when(_numeric(t) | digits, F.try_variant_get(v, "$", sql_type))


def int_is_invalid(v: Column, sql_type: str = "int", t: Column | None = None,
                   value: Column | None = None) -> Column:
    """True when a present, non-null value is not a valid integer.  ``value``
    may pass a precomputed :func:`strict_int` of ``v``."""
    value = strict_int(v, sql_type, t) if value is None else value
    return is_present(v, t) & value.isNull()


def int_is_converted(v: Column, t: Column | None = None, value: Column | None = None) -> Column:
    """True when a valid integer was not written as a JSON integer literal."""
    t = _t(v, t)
    value = strict_int(v, "int", t) if value is None else value
    return value.isNotNull() & ~t.isin(*_INTEGRAL)


def lenient_int(v: Column, sql_type: str = "int", t: Column | None = None) -> Column:
    """Like :func:`strict_int`, but numeric strings may hold a fraction or exponent."""
    t = _t(v, t)
    text = F.try_variant_get(v, "$", "string")
    from_text = F.when(
        (t == "STRING") & text.rlike(_NUMERIC_TEXT),
        F.trim(text).try_cast("decimal(38,10)").try_cast(sql_type),
    )
    return F.coalesce(strict_int(v, sql_type, t), from_text)


def strict_string(v: Column, t: Column | None = None) -> Column:
    """The decoded text of a JSON string, or NULL for any other kind."""
    return F.when(_t(v, t) == "STRING", F.try_variant_get(v, "$", "string"))


def lenient_double(v: Column, t: Column | None = None) -> Column:
    """A JSON number or numeric string as DOUBLE; NULL for anything else."""
    t = _t(v, t)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(_numeric(t), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & text.rlike(_NUMERIC_TEXT), F.trim(text).try_cast("double"))
    )


def json_text(v: Column) -> Column:
    """A variant value written back as JSON text (``null`` for JSON null)."""
    return F.to_json(v)


# ---------------------------------------------------------------------------
# Paths
# ---------------------------------------------------------------------------

def key_segment(key: str) -> str:
    """One object-key step of a variant path."""
    if "'" not in key:
        return "['" + key + "']"
    if '"' not in key:
        return '["' + key + '"]'
    raise ValueError(f"key holds both quote characters: {key!r}")


def key_path(*keys: str) -> str:
    """Variant path for a chain of object keys."""
    return "$" + "".join(key_segment(k) for k in keys)


def get(v: Column, *keys: str) -> Column:
    """Sub-variant at a chain of object keys; SQL NULL when absent."""
    return F.try_variant_get(v, key_path(*keys), "variant")


def pointer_tokens(pointer: str) -> list[str]:
    """Split a JSON Pointer (RFC 6901) into unescaped reference tokens.

    The URI fragment form (``#/a/b``) is percent-decoded first.
    """
    if pointer.startswith("#"):
        pointer = urllib.parse.unquote(pointer[1:])
    if pointer == "":
        return []
    if not pointer.startswith("/"):
        raise ValueError(f"not a JSON Pointer: {pointer!r}")
    return [t.replace("~1", "/").replace("~0", "~") for t in pointer[1:].split("/")]


def pointer_paths(pointer: str) -> list[str]:
    """Every variant path a pointer may mean.

    A token of digits is an index on arrays and a key on objects; a variant
    path step is one or the other, so each such token yields both readings.
    At most one reading resolves on a given document.
    """
    choices = []
    for token in pointer_tokens(pointer):
        options = [key_segment(token)]
        if token.isdigit() and (token == "0" or not token.startswith("0")):
            options.append(f"[{token}]")
        choices.append(options)
    return ["$" + "".join(steps) for steps in product(*choices)]


def resolve_pointer(v: Column, pointer: str) -> Column:
    """Sub-variant a JSON Pointer resolves to; SQL NULL when it does not resolve."""
    paths = pointer_paths(pointer)
    cols = [F.try_variant_get(v, p, "variant") for p in paths]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)
