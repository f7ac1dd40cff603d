"""JSON typing helpers over Spark's Variant type.

Documents are parsed once with ``try_parse_json``; the helpers below inspect
the parsed value without re-reading the text.  ``schema_of_variant`` tells the
JSON kind of a value: integers written without '.' or exponent that fit in 64
bits are ``BIGINT``; every other number is ``DECIMAL(p,s)`` or ``DOUBLE``
(``1.0`` reads as ``DECIMAL(1,0)``, so it is not an integer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse_document(text: Column) -> Column:
    """Parse JSON text into a Variant; malformed text gives NULL."""
    return F.try_parse_json(text)


def looks_like_object(text: Column) -> Column:
    """True when the text starts, after JSON white space, with '{'."""
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))


def field(value: Column, name: str) -> Column:
    """Top-level field of a Variant object as a Variant.

    SQL NULL means the key is absent (or the value is not an object); a JSON
    null is a non-NULL Variant for which ``is_variant_null`` is true.
    """
    path = "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(value, path, "variant")


def fields(value: Column, names: list[str]) -> Column:
    """Several top-level fields at once, as a struct of Variants (one pass
    over the object instead of one lookup per field).  A field is SQL NULL
    when absent and a JSON null Variant when null."""
    spec = ",".join(f"`{n}`:variant" for n in names)
    return F.try_variant_get(value, "$", f"struct<{spec}>")


def _schema(value: Column) -> Column:
    return F.schema_of_variant(value)


# Leading word of ``schema_of_variant`` -> JSON kind; anything else is a
# number (DECIMAL, DOUBLE, FLOAT).
_KINDS = {
    "VOID": "null", "BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean",
    "OBJECT": "object", "ARRAY": "array",
}


def kind_of_schema(schema: Column) -> Column:
    """JSON kind from a ``schema_of_variant`` string, computed once."""
    lookup = F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])
    word = F.substring_index(schema, "<", 1)
    return F.when(schema.isNotNull(), F.coalesce(F.element_at(lookup, word), F.lit("number")))


def json_kind(value: Column) -> Column:
    """JSON kind of a Variant: object, array, string, integer, number,
    boolean or null (NULL when the value is absent).  ``integer`` means an
    integer within 64 bits."""
    return kind_of_schema(_schema(value))


def is_object(value: Column) -> Column:
    """Value is a JSON object: only an object casts to a struct (with no
    fields, nothing is extracted), which is cheaper than its schema."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_int64(value: Column) -> Column:
    """Value is a JSON integer within 64 bits."""
    return F.coalesce(_schema(value) == "BIGINT", F.lit(False))


def is_int32(value: Column) -> Column:
    """Value is a JSON integer within 32 bits."""
    n = F.try_variant_get(value, "$", "bigint")
    return is_int64(value) & F.coalesce(n.between(INT32_MIN, INT32_MAX), F.lit(False))


def json_text(value: Column) -> Column:
    """Text of a value: strings as they are, anything else as its JSON text."""
    return F.try_variant_get(value, "$", "string")


def object_id_hex(value: Column) -> Column:
    """Lower-case hex of an extended-JSON object id ``{"$oid": "<24 hex>"}``,
    NULL for anything else."""
    oid = F.try_variant_get(value, "$['$oid']", "variant")
    keys = F.size(F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")))
    text = F.try_variant_get(oid, "$", "string")
    ok = (
        (_schema(oid) == "STRING")
        & (keys == 1)
        & F.regexp_like(text, F.lit("^[0-9a-fA-F]{24}$"))
    )
    return F.when(ok, F.lower(text))


def id_text(value: Column) -> Column:
    """An ``_id`` value as text: a string as it is, an object id as its
    24 lower-case hex, any other value as its JSON text; NULL when absent
    or a JSON null."""
    kind = _schema(value)
    return (
        F.when(kind == "STRING", json_text(value))
        .when(kind == "VOID", F.lit(None))
        .otherwise(F.coalesce(object_id_hex(value), json_text(value)))
    )


def doc_id(doc: Column) -> Column:
    """The document's ``_id`` as text (see :func:`id_text`)."""
    return id_text(field(doc, "_id"))


def is_object_id(value: Column) -> Column:
    """Value is an object id, ``{"$oid": "<24 hex>"}``."""
    return object_id_hex(value).isNotNull()


def repeated_keys_allowed(df: DataFrame) -> DataFrame:
    """Let the frame's session read objects that repeat a key, the last value
    counting, as Spark's typed JSON reader always does."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


_END = "end of text"
_END_MARK = f'{{"{_END}":true}}'


def _listed(text: Column, kind: str) -> Column:
    """The text and an end mark as a list of elements of type ``kind``.

    A parser stops after the first value it finds.  In a list, more text after
    that value makes the list malformed, longer, or end before its mark.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{_END_MARK}]")), f"array<{kind}>")


def is_json(text: Column) -> Column:
    """The whole text is one JSON value."""
    values = _listed(text, "string")
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == _END_MARK), F.lit(False))


def whole_decimals_marked(text: Column) -> Column:
    """JSON text whose numbers like ``5.0`` carry an exponent, ``5.0E0``.

    A Variant keeps ``5.0`` as the decimal 5 and writes it back as an integer,
    but keeps a number with an exponent as a double.  Quotes split the text
    into parts outside and inside strings; escaped backslashes and quotes
    are first set aside as control characters, which JSON text cannot hold.
    """
    has_any = F.regexp_like(text, F.lit(r"[:,\[]\s*-?[0-9]+\.0+[\s,}\]]"))
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(hidden, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, r"(\.0++)(?![0-9eE])", "$1E0")
    ).otherwise(part))
    marked = F.replace(
        F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\")
    )
    return F.when(has_any, marked).otherwise(text)


def with_parsed(
    df: DataFrame, text_col: str = "doc", name: str = "j", keep_decimals: bool = False
) -> DataFrame:
    """Add the parsed Variant of ``text_col`` as column ``name``, parsing each
    line exactly once; text that is not exactly one JSON value gives NULL.
    ``keep_decimals`` keeps ``5.0`` apart from ``5`` when written back.

    Filters on a projected column are pushed below the projection with the
    column's expression substituted, which would parse the text again for
    every such filter.  Emitting the parsed value from a generator (a
    one-element ``inline_outer``) makes it an attribute that later filters
    and projections refer to instead.
    """
    text = F.col(text_col)
    if keep_decimals:
        text = whole_decimals_marked(text)
    rows = _generated(df, [F.col(c) for c in df.columns], _listed(text, "variant"))
    values = F.col("_parsed")
    whole = (F.size(values) == 2) & field(F.get(values, F.lit(1)), _END).isNotNull()
    return rows.select(*df.columns, F.when(whole, F.get(values, F.lit(0))).alias(name))


def _generated(df: DataFrame, cols: list[Column], parsed: Column) -> DataFrame:
    row = F.struct(*cols, parsed.alias("_parsed"))
    return repeated_keys_allowed(df).select(F.inline_outer(F.array(row)))


def typed_value(value: Column, dtype: T.DataType, text=json_text) -> Column:
    """A Variant as a column of type ``dtype``.

    Integers and booleans are taken only from JSON integers (within the
    type's range) and booleans, text by the function ``text``.  A value of
    another type is NULL for that field alone, also inside lists.
    """
    if isinstance(dtype, T.StructType):
        members = [typed_value(field(value, f.name), f.dataType, text).alias(f.name) for f in dtype.fields]
        return F.when(is_object(value), F.struct(*members))
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(elements, lambda x: typed_value(x, dtype.elementType, text))
    if isinstance(dtype, T.StringType):
        return text(value)
    kind = "BOOLEAN" if isinstance(dtype, T.BooleanType) else "BIGINT"
    return F.when(_schema(value) == kind, F.try_variant_get(value, "$", dtype.simpleString()))


def scalar_text(value: Column) -> Column:
    """Text of a string, number or boolean; NULL for objects and lists."""
    return F.when(~F.regexp_like(_schema(value), F.lit("^(OBJECT|ARRAY)")), json_text(value))


def parse_typed(df: DataFrame, text: Column, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` and the struct ``m``: the fields of ``schema`` read
    from JSON object text by :func:`typed_value`.  Text that is not exactly
    one JSON object gives NULL fields.  Only those fields are built."""
    keep = keep or []
    members = ",".join(f"`{f.name}`:variant" for f in schema.fields)
    rows = _generated(df, [F.col(c) for c in keep], _listed(text, f"struct<{members},`{_END}`:boolean>"))
    values = F.col("_parsed")
    whole = (F.size(values) == 2) & F.get(values, F.lit(1))[_END]
    typed = [
        F.when(whole, typed_value(F.get(values, F.lit(0))[f.name], f.dataType)).alias(f.name) for f in schema.fields
    ]
    return rows.select(*keep, F.struct(*typed).alias("m"))
