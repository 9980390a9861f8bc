"""Strict JSON typing with Spark's variant type.

``from_json`` is forgiving: a number read into a string field becomes its
text, and it cannot tell an integer from ``1.0``.  Jobs that must *validate*
landed JSON (an integer key, text-only attributes) parse each line once into
a variant and ask for the JSON type of each field.  Everything stays inside
the JVM as built-in expressions, so it runs in whole-stage code generation.

Type names are those of ``schema_of_variant``: ``STRING``, ``BIGINT`` (any
integer within 64 bits), ``DECIMAL(p,s)`` (larger integers and exact
fractions), ``DOUBLE`` (exponent notation), ``BOOLEAN``, ``VOID`` (JSON
null), ``OBJECT<...>`` and ``ARRAY<...>``.  An absent field has no type (SQL
null).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(name: str) -> str:
    if name.replace("_", "").isalnum():
        return f"$.{name}"
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


#: Options that make ``from_json`` refuse what only looks like JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def typed_json(text, schema: T.StructType, fits: str | None = None) -> Column:
    """The text as ``schema`` when it is exactly one JSON value; else null.

    A parser stops after the first value and ignores what follows.  So the text
    is parsed as the first of two array elements, the second being its own hash:
    anything after the value either breaks the array or moves the hash.

    With ``fits``, the result also has a boolean field of that name: false when a
    field that is present cannot take its declared type.

    The result is a generator, to be selected as a column of its own.  Spark
    copies a plain expression into every filter and column that uses it; what a
    generator returns is computed once for each row.
    """
    t = _col(text)
    mark = F.xxhash64(t).cast("string")
    pair = T.ArrayType(T.StructType(schema.fields + [T.StructField("#", T.StringType())]))
    array = F.concat(F.lit("["), t, F.lit(',{"#":"'), mark, F.lit('"}]'))

    def first(values, *more):
        whole = (F.size(values) == 2) & (F.element_at(values, 2).getField("#") == mark)
        doc = F.element_at(values, 1)
        return F.when(whole & doc.isNotNull(), F.struct(*[doc.getField(f.name).alias(f.name)
                                                          for f in schema.fields], *more))

    if fits is None:
        return F.explode(F.transform(F.array(F.from_json(array, pair, STRICT)), lambda v: first(v)))
    # only an object can report the values that did not fit
    outer = T.StructType([T.StructField("v", pair), T.StructField("bad", T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"v":'), array, F.lit("}")), outer,
                         STRICT | {"columnNameOfCorruptRecord": "bad"})
    return F.explode(F.transform(F.array(parsed), lambda o: first(
        o.getField("v"), o.getField("bad").isNull().alias(fits))))


def parse_object(text) -> Column:
    """The text parsed as a variant when, trimmed, it is one JSON object; else null.

    An object that repeats a field name is not accepted.  A generator, like
    :func:`typed_json`, and strict in the same way.
    """
    t = _col(text)
    mark = F.xxhash64(t)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.explode(F.transform(F.array(pair), lambda v: F.when(
        t.rlike(r"^\s*\{") & (F.try_variant_get(v, "$[1]", "bigint") == mark), F.variant_get(v, "$[0]", "variant"))))


def field_type(obj, name: str) -> Column:
    """JSON type of field ``name`` of a variant object; null when absent."""
    return F.schema_of_variant(F.variant_get(_col(obj), _path(name), "variant"))


def is_number_type(type_col: Column) -> Column:
    """True for the JSON number types: BIGINT, DECIMAL(p,s) and DOUBLE."""
    return (type_col == "BIGINT") | (type_col == "DOUBLE") | type_col.startswith("DECIMAL")


def string_or_null(obj, name: str) -> Column:
    """True when the field is absent, JSON null or a JSON string."""
    t = field_type(obj, name)
    return t.isNull() | t.isin("STRING", "VOID")


def string_field(obj, name: str) -> Column:
    """The field's text when it is a JSON string; null otherwise."""
    return F.when(field_type(obj, name) == "STRING",
                  F.variant_get(_col(obj), _path(name), "string"))


def int64_field(obj, name: str) -> Column:
    """The field as bigint when it is a JSON integer within 64 bits; null otherwise."""
    return F.when(field_type(obj, name) == "BIGINT",
                  F.variant_get(_col(obj), _path(name), "bigint"))


def text_or_json(obj, name: str) -> Column:
    """A JSON string's text, or the JSON text of any other non-null value."""
    t = field_type(obj, name)
    v = F.variant_get(_col(obj), _path(name), "variant")
    return (F.when(t == "STRING", F.variant_get(_col(obj), _path(name), "string"))
            .when(t.isNotNull() & (t != "VOID"), F.to_json(v)))


def number_as_text(obj, name: str) -> Column:
    """A JSON number as the shortest decimal text of its double, without exponent (5 -> '5.0')."""
    return plain_number(F.variant_get(_col(obj), _path(name), "double").cast("string"))


def plain_number(text: Column) -> Column:
    """The text of a double with its point moved to where an exponent puts it (``1.5E-3`` -> ``0.0015``)."""
    parts = r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$"
    sign, first, rest, power = (F.regexp_extract(text, parts, i) for i in (1, 2, 3, 4))
    digits = F.concat(first, F.regexp_replace(rest, "^0$", ""))
    whole = power.try_cast("int") + 1
    fraction = F.substring(digits, whole + 1, F.length(digits))
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), whole), whole, F.lit("0")), F.lit("."),
                     F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    return F.when(text.rlike(parts), F.concat(sign, F.when(whole > 0, large).otherwise(small))).otherwise(text)
