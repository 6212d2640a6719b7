"""Raw ingest: typed base columns, rescued leftovers and corrupt lines (no row dropped)."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from driftflow.operators.compute import with_computed
from driftflow.functions.json import (
    ENTRY_TYPE, json_document, line_kind, mark_numbers, numbers_differ, object_members,
    unmark_numbers, unwrap_members,
)

RESCUE_COLUMNS = ["_rescued_data", "parsed_rescue", "_corrupt_record"]


def _entry(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), value.alias("value"))


def _struct_paths(schema: StructType, prefix: tuple = ()) -> list[tuple[tuple, StructType]]:
    """Every struct-typed path of ``schema`` (root first), with its type."""
    out = [(prefix, schema)]
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            out.extend(_struct_paths(field.dataType, prefix + (field.name,)))
    return out


def _typed_at(typed: Column, path: tuple) -> Column:
    for name in path:
        typed = typed.getField(name)
    return typed


def rescue_entries(members: Column, typed: Column, schema: StructType,
                   nested: dict[str, tuple[Column, Column]] | None = None) -> Column:
    """``array<struct<key,value>>`` of the members of one JSON object that the
    typed struct did not take.

    A member is rescued when its name is not in ``schema`` (case-sensitive)
    or its value does not fit the declared type, in which case the typed value
    is NULL. Unknown members of a known struct are rescued under their
    parent's name; a struct member that is not an object, or an array with a
    misfit element, is rescued whole. A STRING field takes any value.
    ``nested`` maps a struct field name to its (members map, rescued map)
    columns, computed beforehand.
    """
    nested = nested or {}
    arrived = []
    names = [f.name for f in schema.fields]
    unknown = F.map_entries(F.map_filter(members, lambda k, _v: reduce(and_, [k != n for n in names], F.lit(True))))
    extras = []
    for field in schema.fields:
        raw = F.try_element_at(members, F.lit(field.name))
        present = raw.isNotNull() & ~F.is_variant_null(raw)
        taken = typed.getField(field.name)
        dtype = field.dataType
        if isinstance(dtype, StructType):
            inner, rescued = nested[field.name]
            value = F.when(inner.isNull(), raw).otherwise(F.to_variant_object(rescued))
            keep = present & (inner.isNull() | (F.size(rescued) > 0))
            arrived.append(F.coalesce(F.size(rescued) == 0, F.lit(False)) & inner.isNotNull())
        elif isinstance(dtype, (ArrayType, MapType)):
            keep, value = lost(raw, taken, dtype), raw
        else:
            keep = present & taken.isNull()
            value = raw
            arrived.append(taken.isNotNull())
        extras.append(F.when(keep, _entry(field.name, value)))
    if not extras:
        return unknown.cast(ENTRY_TYPE)
    kept = F.filter(F.array(*extras), lambda e: e.isNotNull())
    entries = F.concat(unknown.cast(ENTRY_TYPE), kept.cast(ENTRY_TYPE))
    if not arrived:
        return entries
    # Names are unique in an object: when as many fields arrived whole as it has members, nothing is left to look for.
    whole = F.size(members) == reduce(add, [a.cast("int") for a in arrived])
    return F.when(whole, F.array().cast(ENTRY_TYPE)).otherwise(entries)


def lost(sent: Column, typed: Column, dtype: DataType) -> Column:
    """Whether the JSON value ``sent`` holds anything, at any depth, that ``typed`` does not have.

    Sent nulls hold nothing. Everything else must have arrived: a member under its own name, every
    element in its place, and a scalar as a value that is not NULL.
    """
    given = sent.isNotNull() & ~F.is_variant_null(sent)
    if isinstance(dtype, StructType):
        names = F.array(*[F.lit(f.name) for f in dtype.fields]).cast("array<string>")

        def missing(members: Column) -> Column:
            out = members.isNull() | F.exists(F.map_keys(members), lambda k: ~F.array_contains(names, k))
            for f in dtype.fields:
                out = out | lost(F.try_element_at(members, F.lit(f.name)), typed.getField(f.name), f.dataType)
            return out
        # A one-element array gives the members a name, so that they are read once and not per field.
        gone = typed.isNull() | F.exists(F.array(object_members(sent)), missing)
    elif isinstance(dtype, ArrayType):
        pairs = F.zip_with(F.try_variant_get(sent, "$", "array<variant>"), typed,
                           lambda s, t: lost(s, t, dtype.elementType))
        gone = pairs.isNull() | F.exists(pairs, lambda p: p)
    elif isinstance(dtype, MapType):
        members = F.map_entries(object_members(sent))
        gone = typed.isNull() | members.isNull() | F.exists(
            members, lambda e: lost(e["value"], F.try_element_at(typed, e["key"]), dtype.valueType))
    else:
        gone = typed.isNull()
    return F.coalesce(given & gone, F.lit(False))


def with_rescue_map(df: DataFrame, members: str, typed: str, schema: StructType,
                    out: str) -> DataFrame:
    """Add ``out``: the rescued members (``map<string,variant>``) of each row.

    Member maps of nested structs are computed top-down and rescued maps
    bottom-up, each level once per row, so nesting does not repeat work.
    """
    paths = _struct_paths(schema)
    index = {path: i for i, (path, _) in enumerate(paths)}
    mcol = {(): members}
    for depth in range(1, max(len(p) for p, _ in paths) + 1):
        level = {}
        for path, _ in paths:
            if len(path) == depth:
                parent = F.col(mcol[path[:-1]])
                mcol[path] = f"_members_{index[path]}"
                level[mcol[path]] = object_members(F.try_element_at(parent, F.lit(path[-1])))
        if level:
            df = with_computed(df, **level)
    rcol = {}
    for depth in range(max(len(p) for p, _ in paths), -1, -1):
        level = {}
        for path, stype in paths:
            if len(path) != depth:
                continue
            children = {f.name: (F.col(mcol[path + (f.name,)]), F.col(rcol[path + (f.name,)]))
                        for f in stype.fields if isinstance(f.dataType, StructType)}
            entries = rescue_entries(F.col(mcol[path]), _typed_at(F.col(typed), path), stype,
                                     children)
            rcol[path] = out if depth == 0 else f"_rescued_{index[path]}"
            level[rcol[path]] = F.map_from_entries(entries)
        df = with_computed(df, **level)
    helper = [c for c in list(mcol.values()) + list(rcol.values()) if c not in (members, out)]
    return df.drop(*helper)


def parse_with_rescue(lines: DataFrame, base_schema: StructType, value_col: str = "value",
                      keep_value: bool = False) -> DataFrame:
    """Parse JSON lines against a frozen base schema.

    Output: the input columns (without ``value`` unless ``keep_value``), one
    column per base field, ``_rescued_data`` (JSON text of what the schema did
    not take, NULL when nothing), ``parsed_rescue`` (the same with top-level
    quoted JSON unwrapped one level) and ``_corrupt_record`` (the line when it
    is not exactly one JSON object; its parsed columns are then NULL). Numbers
    in the rescued texts are written as they were sent.
    """
    value = F.col(value_col)
    marked, differ = F.col("_marked"), F.coalesce(numbers_differ(value), F.lit(False))
    staged = with_computed(lines, _marked=differ, _text=F.when(differ, mark_numbers(value)).otherwise(value))
    staged = with_computed(staged, _doc=json_document(F.col("_text")))
    staged = with_computed(staged, _members=object_members(F.col("_doc")))
    is_object = F.col("_members").isNotNull()
    staged = with_computed(staged, _typed=F.when(is_object, F.from_json(value, base_schema)))
    staged = with_rescue_map(staged, "_members", "_typed", base_schema, "_rescue_map")
    has_rescue = F.size(F.col("_rescue_map")) > 0
    carry = [c for c in lines.columns if keep_value or c != value_col]

    def text(members: Column) -> Column:
        return F.when(has_rescue, F.when(marked, unmark_numbers(F.to_json(members))).otherwise(F.to_json(members)))
    return staged.select(
        *carry,
        *[F.col("_typed").getField(f.name).alias(f.name) for f in base_schema.fields],
        text(F.col("_rescue_map")).alias("_rescued_data"),
        text(unwrap_members(F.col("_rescue_map"), marked=marked)).alias("parsed_rescue"),
        F.when(~is_object, value).alias("_corrupt_record"),
    )


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_doc`` (variant or NULL), ``_members`` (object map or NULL) and
    ``kind`` (object / not_object / malformed)."""
    staged = with_computed(lines, _doc=json_document(F.col(value_col)))
    staged = with_computed(staged, _members=object_members(F.col("_doc")))
    return with_computed(staged, kind=line_kind(F.col("_doc"), F.col("_members")))


def scalar_text(members: Column, name: str) -> Column:
    """A top-level member as text when it is a string, number or boolean; NULL
    when absent, JSON null, an object or an array."""
    raw = F.try_element_at(members, F.lit(name))
    shape = F.schema_of_variant(raw)
    scalar = ~(shape.startswith("OBJECT") | shape.startswith("ARRAY") | (shape == "VOID"))
    return F.when(scalar, F.try_variant_get(raw, "$", "string"))
