"""Lenient reading of JSON envelopes with Spark's VARIANT type.

Producers write numbers and booleans in several forms.  The rules:

* integers accept JSON numbers (fractions truncated toward zero) and strings
  holding a number; anything else, or a value out of range, cannot convert;
* booleans accept ``true``/``false``, the strings ``"true"``/``"false"`` and
  integral numbers (0 is false);
* strings accept any scalar, written as text.

A field that is absent or JSON null gives NULL.  A field that is present but
cannot convert is *bad*; callers turn that into a ``bad_type`` error.
Everything here is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_INTEGRAL_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\([0-9]+,0\\))$"
_NUMBER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"
_SCALAR_KINDS = "^(STRING|BOOLEAN|TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"
_NUMERIC_TEXT = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


@dataclass(frozen=True)
class Converted:
    """A converted field: its typed value and whether conversion failed."""

    value: Column
    bad: Column


def parse_object(value: Column) -> Column:
    """The value as a VARIANT when it is exactly one JSON object, else NULL.

    Spark's parser ignores text after the first complete value.  So the value is
    parsed as the first of two array elements, the second being the value's own
    hash: it is read only where the value is one element and nothing else.
    """
    mark = F.xxhash64(value).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark, F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "string") == mark
    is_object = F.btrim(value, F.lit(" \t\r\n")).startswith("{")
    return F.when(is_object & whole, F.variant_get(pair, "$[0]", "variant"))


#: Whether an object may repeat a name; Spark takes the setting in when an expression enters a plan.
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def with_object(log: DataFrame, name: str, unless: Column | None = None) -> DataFrame:
    """``log`` with its ``value`` parsed by ``parse_object`` as column ``name``; of a repeated field the last one counts.

    Rows where ``unless`` is true get NULL and cost no parsing.
    """
    conf = log.sparkSession.conf
    before = conf.get(_REPEATED_NAMES, None)
    conf.set(_REPEATED_NAMES, "true")
    try:
        parsed = parse_object(F.col("value"))
        return log.withColumn(name, parsed if unless is None else F.when(~unless, parsed))
    finally:
        conf.unset(_REPEATED_NAMES) if before is None else conf.set(_REPEATED_NAMES, before)


#: Texts of fields, each after a newline, of which one may stand for a nested value, or for a number whose text depends on how it is read.
_UNCLEAR_TEXT = (
    '\\n(?:[{\\["]|(?!(?:0|-?[1-9][0-9]{0,17})(?:\\n|\\z))-?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?:\\n|\\z))'
)
#: Read JSON as strictly as ``parse_object`` does.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_plain(log: DataFrame, shape: str, objects: list[str], fields: dict[str, str]) -> DataFrame:
    """Add ``_plain``, and as ``_p_<name>`` the fields of the records where it is true.

    A record is plain when every rule above gives the same for it as simply reading it as one typed
    structure: its ``objects``, numbers and booleans are there, and no text is written in a form that needs a
    closer look.  That is many times cheaper than asking a VARIANT for each field.
    ``shape`` is the envelope's type, ``fields`` maps names to paths.
    """
    mark = F.xxhash64("value").cast("string")
    # As in parse_object, the value must be all there is before the second element.
    pair = F.concat(F.lit("["), F.col("value"), F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    read = log.withColumn("_pair", F.from_json(pair, f"array<struct<{shape}, _mark: string>>", _STRICT))
    record = read.schema["_pair"].dataType.elementType
    first = F.get("_pair", F.lit(0))
    plain = (F.size("_pair") == 2) & (F.get("_pair", F.lit(1))["_mark"] == mark)
    found, texts = [], []
    for path in [*objects, *fields.values()]:
        value, kind = first, record
        for name in path.split("."):
            value, kind = value[name], kind[name].dataType
        if isinstance(kind, StringType):
            texts.append(value)
        else:
            # One that is absent and one that cannot convert are both NULL here.
            plain = plain & value.isNotNull()
        found.append(value)
    plain = plain & ~F.concat(F.lit("\n"), F.concat_ws("\n", *texts)).rlike(_UNCLEAR_TEXT)
    typed = [v.alias(f"_p_{n}") for n, v in zip(fields, found[len(objects) :], strict=True)]
    return read.select(*log.columns, F.coalesce(plain, F.lit(False)).alias("_plain"), *typed)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); NULL when absent, variant null for JSON null."""
    return F.variant_get(v, path, "variant")


@dataclass(frozen=True)
class Field:
    """A field of a VARIANT: itself, its kind and its text."""

    value: Column
    kind: Column
    text: Column


def convert_fields(
    v: Column, paths: dict[str, str], convert: Callable[[dict[str, Field]], dict[str, Converted]]
) -> Column:
    """Structure of the converted fields of the VARIANT ``v``, and ``_bad``, whether one could not convert.

    NULL where ``v`` is NULL.  ``convert`` gets the fields at ``paths`` (``$.a.b``).  Every step goes through an array
    of one element, which works its fields out once, and only in rows that have it.
    """
    fields = F.transform(
        F.when(v.isNotNull(), F.array(v)), lambda x: F.struct(*[field(x, p).alias(n) for n, p in paths.items()])
    )
    read = F.transform(
        fields,
        lambda x: F.struct(
            *[x[n].alias(n) for n in paths],
            *[F.schema_of_variant(x[n]).alias(f"_k_{n}") for n in paths],
            *[F.try_variant_get(x[n], "$", "string").alias(f"_t_{n}") for n in paths],
        ),
    )

    def converted(x: Column) -> Column:
        found = convert({n: Field(x[n], x[f"_k_{n}"], x[f"_t_{n}"]) for n in paths})
        bad = F.greatest(*[F.coalesce(c.bad, F.lit(False)) for c in found.values()])
        return F.struct(*[c.value.alias(n) for n, c in found.items()], bad.alias("_bad"))

    return F.get(F.transform(read, converted), F.lit(0))


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != "VOID")


def to_integer(f: Field, sql_type: str = "int") -> Converted:
    """Lenient integer of ``sql_type`` (``int`` or ``bigint``)."""
    from_text = F.when(
        f.text.rlike(_NUMERIC_TEXT),
        F.regexp_extract(f.text, "^[+-]?[0-9]+", 0).try_cast(sql_type),
    )
    value = F.when(f.kind == "STRING", from_text).when(
        f.kind.rlike(_NUMBER_KINDS), F.try_variant_get(f.value, "$", sql_type)
    )
    return Converted(value, _present(f.kind) & value.isNull())


def to_boolean(f: Field) -> Converted:
    """Lenient boolean."""
    value = (
        F.when(f.kind == "BOOLEAN", f.text == "true")
        .when(f.kind.rlike(_INTEGRAL_KINDS), F.try_variant_get(f.value, "$", "decimal(38,0)") != 0)
        .when((f.kind == "STRING") & (f.text == "true"), F.lit(True))
        .when((f.kind == "STRING") & (f.text == "false"), F.lit(False))
    )
    return Converted(value, _present(f.kind) & value.isNull())


def to_text(f: Field) -> Converted:
    """Lenient string: any scalar as text."""
    value = F.when(f.kind.rlike(_SCALAR_KINDS), f.text)
    return Converted(value, _present(f.kind) & value.isNull())


def object_present(f: Field) -> Converted:
    """Presence of a nested object; a scalar or array in its place is bad."""
    is_object = f.kind.startswith("OBJECT")
    return Converted(_present(f.kind) & is_object, _present(f.kind) & ~is_object)


def unknown_fields(obj: Column, known: list[str], prefix: str = "") -> Column:
    """Map from ``prefix + name`` to JSON text for the object's fields not in ``known``.

    A name that has a dot itself is quoted, so that no two fields share a path.
    Gives an empty map when ``obj`` is not an object.
    """
    as_map = obj.try_cast("map<string,variant>")
    others = F.map_filter(as_map, lambda k, _: ~k.isin(*known))
    others = F.transform_keys(others, lambda k, _: F.concat(F.lit(prefix), _path_name(k)))
    texts = F.transform_values(others, lambda _, x: F.to_json(x))
    return F.coalesce(texts, F.create_map().cast("map<string,string>"))


def _path_name(name: Column) -> Column:
    unclear = name.contains(".") | name.startswith('"')
    return F.when(unclear, F.concat(F.lit('"'), name, F.lit('"'))).otherwise(name)


def unknown_under(unknown: Column, prefix: str) -> Column:
    """Entries of an unknown-field map directly under ``prefix``, by their own names."""

    def rest(key: Column) -> Column:
        return key.substr(F.lit(len(prefix) + 1), F.length(key))

    direct = F.map_filter(
        unknown, lambda k, _: k.startswith(prefix) & (rest(k).startswith('"') | ~rest(k).contains("."))
    )
    return F.transform_keys(
        direct,
        lambda k, _: F.when(rest(k).startswith('"'), rest(k).substr(F.lit(2), F.length(rest(k)) - 2)).otherwise(rest(k)),
    )


def json_object(known: list[tuple[str, Column]], extra: Column | None = None) -> Column:
    """JSON object text from (name, column) pairs, leaving out NULL columns.

    Each column is a scalar, or a VARIANT for nested values.  ``extra`` is a
    map of name -> JSON text merged into the object, for fields kept verbatim.
    """
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("k"), col.cast("variant").alias("v"))
            for name, col in known
        ]
    )
    kept = F.filter(entries, lambda e: e["v"].isNotNull())
    m = F.map_from_entries(kept)
    if extra is not None:
        m = F.map_concat(m, F.transform_values(extra, lambda _, t: F.parse_json(t)))
    return F.to_json(m)
