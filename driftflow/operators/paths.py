"""List the node paths of JSON documents in one pass.

A path is member names joined by ``.``, with ``[]`` appended for array
elements. Each level's nodes are an array computed from those of the level above,
and one ``explode`` turns all of them into rows: no shuffle, and no row carries
the document it came from. As many levels are built as the deepest document has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from driftflow.functions.json import variant_kind
from driftflow.operators.compute import with_computed

NODES_TYPE = "array<struct<path:string,member:boolean,value:variant>>"
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
# What turns the values of compact JSON text into samples of their kind. Every match begins where the last one
# ended, so that member names are passed over whole, whatever characters they hold.
_SAMPLES = [
    (rf'\G((?:[^"]++|{_TEXT}:)*+){_TEXT}', '$1""'),
    (rf'\G((?:[^"0-9]++|{_TEXT})*+)[0-9]++', "$11"),
    (rf'\G((?:[^"f]++|{_TEXT})*+)false', "$1true"),
]
# JSON text without its brackets: strings, then any other character.
_NO_BRACKET = r'"(?:[^"\\]|\\.)*+"|[^\[\]{}]'
_SCALARS = {"string": '""', "integer": "1", "fraction": "1.1", "boolean": "true", "null": "null"}


def _children(path: Column, value: Column) -> Column:
    """The members of an object or the elements of an array, as nodes."""
    members = F.try_variant_get(value, "$", "map<string,variant>")
    elements = F.try_variant_get(value, "$", "array<variant>")
    prefix = F.when(path.isNull(), F.lit("")).otherwise(F.concat(path, F.lit(".")))
    from_members = F.transform(F.map_entries(members), lambda e: F.struct(
        F.concat(prefix, e["key"]).alias("path"), F.lit(True).alias("member"),
        e["value"].alias("value")))
    from_elements = F.transform(elements, lambda x: F.struct(
        F.concat(F.coalesce(path, F.lit("")), F.lit("[]")).alias("path"),
        F.lit(False).alias("member"), x.alias("value")))
    return F.coalesce(from_members.cast(NODES_TYPE), from_elements.cast(NODES_TYPE),
                      F.array().cast(NODES_TYPE))


def kind_sample(value: Column) -> Column:
    """JSON text with the member names of ``value`` and, for each value in it, one of the same kind.

    Few samples stand for many values. NULL where text cannot show the kinds: numbers too
    large for a double are written as ``"Infinity"``, like a string.
    """
    text = F.to_json(value)
    hidden = text.rlike('"-?Infinity"') & F.schema_of_variant(value).rlike("DOUBLE|VARIANT")
    inner = text
    for pattern, sample in _SAMPLES:
        inner = F.regexp_replace(inner, pattern, sample)
    scalar = F.try_element_at(F.create_map(*[F.lit(x) for pair in _SCALARS.items() for x in pair]), variant_kind(value))
    return F.when(F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)<"), F.when(~hidden, inner)).otherwise(scalar)


def nesting_depth(doc: Column) -> Column:
    """How many objects and arrays lie inside each other in a variant; 0 for a scalar."""
    brackets = F.split(F.regexp_replace(F.to_json(doc), _NO_BRACKET, ""), "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(seen: Column, bracket: Column) -> Column:
        now = seen["now"] + F.when(bracket.isin("{", "["), 1).when(bracket.isin("}", "]"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(seen["most"], now).alias("most"))

    return F.aggregate(brackets, start, step, lambda seen: seen["most"])


def json_nodes(df: DataFrame, doc_col: str, carry: list[str]) -> DataFrame:
    """Rows ``(*carry, path, member, kind)`` for every node of the variant
    documents in ``doc_col`` (objects' members and arrays' elements).

    ``kind`` is string, integer, fraction, boolean, object, array or null.
    ``member`` is false for array elements.
    """
    depth = df.agg(F.max(nesting_depth(F.col(doc_col)))).first()[0] or 1
    levels = [f"_level{i}" for i in range(depth)]
    nodes = with_computed(df.select(*carry, F.col(doc_col).alias("_root")),
                          **{levels[0]: _children(F.lit(None).cast("string"), F.col("_root"))})
    for above, level in zip(levels, levels[1:]):
        nodes = with_computed(nodes, **{level: F.flatten(F.transform(
            above, lambda n: _children(n["path"], n["value"])))})
    nodes = nodes.select(*carry, F.explode(F.concat(*levels)).alias("_node"))
    return nodes.select(*carry, "_node.path", "_node.member", variant_kind(F.col("_node.value")).alias("kind"))
