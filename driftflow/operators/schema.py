"""Merging the schemas of JSON documents (the schema table) and type text.

Each document's shape is computed in the JVM with ``schema_of_variant``.
Every task merges the shapes of its own rows case-sensitively (``mapInPandas``),
so that only one type per task and group is shuffled. Most tasks find the same
types; distinct ones are merged once more, and the driver merges what is left.
The result does not depend on row order or partitioning. (Spark's ``schema_of_variant_agg`` is not
used: it folds names that differ only by case, depending on partitioning.)

Spark also folds such names between the elements of one array. The few
documents whose own names differ only by case therefore reach the task's merge
as text, which takes their shape from it; no text leaves the task.

The merged type is normalized:

* ``VOID`` (always null) -> ``STRING``; ``ARRAY<VOID>`` -> ``ARRAY<STRING>``
* ``VARIANT`` (conflicting kinds, e.g. object against scalar) -> ``STRING``
* ``DECIMAL(p,s)`` with ``s > 0`` (fractions, alone or with integers) -> ``DOUBLE``
* ``OBJECT<>`` (only empty objects) -> ``STRING``

Fields are unioned recursively, kept case-sensitively and sorted by name.
A group without documents gets the sentinel ``STRING``.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType,
    IntegerType, LongType, MapType, NullType, ShortType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType, VariantType,
)

from driftflow.operators.compute import with_computed

# Ship this module's code with the per-partition merge so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENTINEL = "STRING"
_SIMPLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


# The next member name in JSON text. Other strings are skipped whole and every match begins where the last
# one ended, so that quotes inside long strings are read once.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MEMBER_NAMES = rf'\G(?:[^"]++|{_STRING}(?!\s*+:))*+({_STRING})\s*+:'


def _names_fold(doc_text: Column) -> Column:
    """Whether a JSON text has member names, at any depth, that differ only by case."""
    names = F.regexp_extract_all(doc_text, F.lit(_MEMBER_NAMES), F.lit(1))
    # A one-element array gives the names a name, so that they are extracted once.
    return F.exists(F.array(names), lambda found: F.size(F.array_distinct(found)) != F.size(
        F.array_distinct(F.transform(found, lambda n: F.lower(n)))))


def document_shape(doc_text: Column) -> Column:
    """Spark's variant schema text of one JSON object, or the object itself when
    it has arrays of objects and names that differ only by case; NULL for text that
    is not a JSON object, which takes no part in merges."""
    shape = F.schema_of_variant(F.try_parse_json(doc_text))
    folds = shape.contains("ARRAY<OBJECT<") & _names_fold(doc_text)
    return F.when(shape.startswith("OBJECT<"), F.when(folds, F.trim(doc_text)).otherwise(shape))


_WORDS = {
    "VOID": NullType, "VARIANT": VariantType, "STRING": StringType, "BIGINT": LongType,
    "INT": IntegerType, "SMALLINT": ShortType, "TINYINT": ShortType, "DOUBLE": DoubleType,
    "FLOAT": FloatType, "BOOLEAN": BooleanType, "DATE": DateType, "TIMESTAMP": TimestampType,
    "TIMESTAMP_NTZ": TimestampNTZType,
}


class _ShapeReader:
    """Reads type text such as ``OBJECT<a: BIGINT, `b-c`: ARRAY<VOID>>`` (also
    ``STRUCT<...>``) into Spark type objects, in plain Python so executors
    can run it."""

    def __init__(self, text: str):
        self.text, self.pos = text, 0

    def _take(self, token: str) -> bool:
        if self.text.startswith(token, self.pos):
            self.pos += len(token)
            return True
        return False

    def _name(self) -> str:
        if self._take("`"):
            out = []
            while True:
                ch = self.text[self.pos]
                self.pos += 1
                if ch == "`":
                    if self._take("`"):
                        out.append("`")
                        continue
                    return "".join(out)
                out.append(ch)
        start = self.pos
        while self.text[self.pos] != ":":
            self.pos += 1
        return self.text[start:self.pos]

    def read(self) -> DataType:
        if self._take("OBJECT<") or self._take("STRUCT<"):
            fields = []
            while not self._take(">"):
                self._take(", ") or self._take(",")
                name = self._name()
                self._take(": ") or self._take(":")
                fields.append(StructField(name, self.read(), True))
            return StructType(fields)
        if self._take("ARRAY<"):
            element = self.read()
            self._take(">")
            return ArrayType(element, True)
        if self._take("DECIMAL("):
            end = self.text.index(")", self.pos)
            precision, scale = self.text[self.pos:end].split(",")
            self.pos = end + 1
            return DecimalType(int(precision), int(scale))
        start = self.pos
        while self.pos < len(self.text) and (self.text[self.pos].isalnum()
                                             or self.text[self.pos] == "_"):
            self.pos += 1
        return _WORDS[self.text[start:self.pos].upper()]()


def _fraction(text: str) -> DataType:
    return DoubleType() if "e" in text.lower() or text.rstrip("0")[-1] != "." else LongType()


def _shape_of(value: object) -> DataType:
    """Type of a parsed JSON value; numbers were parsed to their types."""
    if isinstance(value, dict):
        return StructType([StructField(k, _shape_of(value[k]), True) for k in sorted(value)])
    if isinstance(value, list):
        merged: DataType | None = NullType()
        for element in value:
            merged = merge_variant_types(merged, _shape_of(element))
        return ArrayType(merged, True)
    if isinstance(value, DataType):
        return value
    return NullType() if value is None else BooleanType() if isinstance(value, bool) else StringType()


def read_shape(text: str | None) -> DataType | None:
    """Type text, or a JSON object -> Spark type (None stays None)."""
    if text is not None and text.lstrip().startswith("{"):
        return _shape_of(json.loads(text, strict=False, parse_float=_fraction, parse_int=lambda _: LongType()))
    return None if text is None else _ShapeReader(text).read()


def normalize_type(dtype: DataType) -> DataType:
    if isinstance(dtype, (NullType, VariantType)):
        return StringType()
    if isinstance(dtype, DecimalType):
        return DoubleType() if dtype.scale > 0 else (LongType() if dtype.precision <= 18 else dtype)
    if isinstance(dtype, (IntegerType, ShortType)):
        return LongType()
    if isinstance(dtype, FloatType):
        return DoubleType()
    if isinstance(dtype, ArrayType):
        return ArrayType(normalize_type(dtype.elementType), True)
    if isinstance(dtype, StructType):
        if not dtype.fields:
            return StringType()
        fields = sorted(dtype.fields, key=lambda f: f.name.encode("utf-8"))
        return StructType([StructField(f.name, normalize_type(f.dataType), True) for f in fields])
    return dtype


def parse_variant_schema(text: str | None) -> DataType:
    """Variant schema text -> normalized type; None or VOID -> STRING."""
    if text is None:
        return StringType()
    return normalize_type(read_shape(text))


def _quote(name: str) -> str:
    return name if _SIMPLE_NAME.match(name) else "`" + name.replace("`", "``") + "`"


def type_text(dtype: DataType) -> str:
    """Type text in DDL form, e.g. ``STRUCT<a: BIGINT, `b-c`: ARRAY<STRING>>``."""
    if isinstance(dtype, StructType):
        inner = ", ".join(f"{_quote(f.name)}: {type_text(f.dataType)}" for f in dtype.fields)
        return f"STRUCT<{inner}>"
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{type_text(dtype.elementType)}>"
    if isinstance(dtype, MapType):
        return f"MAP<{type_text(dtype.keyType)}, {type_text(dtype.valueType)}>"
    if isinstance(dtype, DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    simple = {
        StringType: "STRING", LongType: "BIGINT", IntegerType: "INT", DoubleType: "DOUBLE",
        BooleanType: "BOOLEAN", DateType: "DATE", TimestampType: "TIMESTAMP",
        TimestampNTZType: "TIMESTAMP_NTZ", ShortType: "SMALLINT", FloatType: "FLOAT",
    }
    for cls, name in simple.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()


def schema_from_text(text: str) -> DataType:
    """Parse a stored schema text (``STRING`` sentinel or ``STRUCT<...>``)."""
    if text.strip().upper() == SENTINEL:
        return StringType()
    return DataType.fromDDL(text)


def _merge_partition(group_cols: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[tuple, DataType | None] = {}
        for pdf in batches:
            for row in pdf.drop_duplicates().itertuples(index=False):
                key = tuple(row[:-1])
                merged[key] = merge_variant_types(merged.get(key), read_shape(row[-1]))
        rows = [(*key, type_text(dtype)) for key, dtype in merged.items() if dtype is not None]
        yield pd.DataFrame(rows, columns=[*group_cols, "_shape"])
    return merge


def raw_merged_shapes(df: DataFrame, doc_col: str, group_cols: list[str]
                      ) -> dict[tuple, DataType]:
    """Un-normalized merged shape per group of JSON object texts in ``doc_col``."""
    shapes = (with_computed(df.where(F.col(doc_col).isNotNull()), _shape=document_shape(F.col(doc_col)))
              .where(F.col("_shape").isNotNull())
              .select(*[F.col(c).cast("string").alias(c) for c in group_cols], "_shape"))
    merge = _merge_partition(group_cols)
    partials = shapes.mapInPandas(merge, shapes.schema).distinct().mapInPandas(merge, shapes.schema).collect()
    merged: dict[tuple, DataType | None] = {}
    for row in partials:
        key = tuple(row[c] for c in group_cols)
        merged[key] = merge_variant_types(merged.get(key), read_shape(row["_shape"]))
    return merged


def merged_schemas(df: DataFrame, doc_col: str, group_cols: list[str]) -> list[tuple]:
    """Merged, normalized schema text per group: ``[(*group values, text), ...]``."""
    out = []
    for key, dtype in raw_merged_shapes(df, doc_col, group_cols).items():
        norm = normalize_type(dtype)
        out.append((*key, type_text(norm) if isinstance(norm, StructType) else SENTINEL))
    return out


def merged_document_schema(df: DataFrame, doc_col: str) -> DataType:
    """Normalized merged type of all JSON texts in ``doc_col`` (STRING if none)."""
    grouped = df.select(F.lit("all").alias("_all"), doc_col)
    shapes = raw_merged_shapes(grouped, doc_col, ["_all"])
    return normalize_type(shapes[("all",)]) if shapes else StringType()


def leaf_paths(dtype: DataType) -> int:
    """Paths ending in a non-struct type; an array counts as one leaf."""
    if isinstance(dtype, StructType):
        return sum(leaf_paths(f.dataType) for f in dtype.fields)
    return 1


def promoted_names(fields: list[str], taken: list[str], suffix: str = "_rescued") -> list[str]:
    """Column names for promoted fields, in order. A field whose name equals,
    ignoring case, a taken column or an earlier field gets ``suffix``."""
    used = {t.lower() for t in taken}
    names = []
    for name in fields:
        out = name
        while out.lower() in used:
            out = out + suffix
        used.add(name.lower())
        used.add(out.lower())
        names.append(out)
    return names


def ddl_columns(schema: StructType) -> str:
    """Column-list DDL (``a STRING, `b-c` BIGINT``) for storing a base schema."""
    return ", ".join(f"{_quote(f.name)} {type_text(f.dataType)}" for f in schema.fields)


def raw_variant_type(text: str | None) -> DataType | None:
    """Variant schema text as a type, keeping VOID, VARIANT and empty structs
    so that later merges follow the same rules."""
    return read_shape(text)


def merge_variant_types(a: DataType | None, b: DataType | None) -> DataType | None:
    """Merge two un-normalized variant schemas the way the aggregate does:
    VOID yields to anything, structs union their fields, arrays merge their
    elements, integer and fraction widen to decimal or double, any other mix
    becomes VARIANT."""
    if a is None or isinstance(a, NullType):
        return b
    if b is None or isinstance(b, NullType):
        return a
    if isinstance(a, StructType) and isinstance(b, StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = merge_variant_types(fields.get(f.name), f.dataType)
        names = sorted(fields, key=lambda n: n.encode("utf-8"))
        return StructType([StructField(n, fields[n], True) for n in names])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_variant_types(a.elementType, b.elementType), True)
    numeric = (LongType, IntegerType, ShortType, DecimalType, DoubleType, FloatType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, (DoubleType, FloatType)) or isinstance(b, (DoubleType, FloatType)):
            return DoubleType()
        da = a if isinstance(a, DecimalType) else DecimalType(19, 0)
        db = b if isinstance(b, DecimalType) else DecimalType(19, 0)
        if not isinstance(a, DecimalType) and not isinstance(b, DecimalType):
            return LongType()
        scale = max(da.scale, db.scale)
        digits = max(da.precision - da.scale, db.precision - db.scale)
        return DecimalType(min(38, digits + scale), scale)
    if type(a) is type(b) and a == b:
        return a
    return VariantType()
