import json
import time

from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from driftflow.operators.paths import json_nodes
from driftflow.operators.schema import (
    SENTINEL, document_shape, leaf_paths, merge_variant_types, merged_document_schema,
    merged_schemas, normalize_type, raw_merged_shapes, read_shape, schema_from_text, type_text,
)

CASES = [
    (['{"b":1}', '{"a":{"x":[1]}}'], "STRUCT<a: STRUCT<x: ARRAY<BIGINT>>, b: BIGINT>"),
    (['{"a":1}', '{"a":1.5}'], "STRUCT<a: DOUBLE>"),
    (['{"a":{"x":"s"}}', '{"a":{"x":7}}'], "STRUCT<a: STRUCT<x: STRING>>"),
    (['{"a":{"x":1}}', '{"a":3}'], "STRUCT<a: STRING>"),
    (['{"a":null,"b":[],"c":{}}'], "STRUCT<a: STRING, b: ARRAY<STRING>, c: STRING>"),
    (['{"a-b":1,"c.d":2,"OBJECT<":3}'], "STRUCT<`OBJECT<`: BIGINT, `a-b`: BIGINT, `c.d`: BIGINT>"),
    (['{"Tier":"x"}', '{"tier":"y"}'], "STRUCT<Tier: STRING, tier: STRING>"),
    (['{"x":[{"Tier":1},{"tier":2.5}]}', '{"x":[{"a\\"b":true}]}'],
     'STRUCT<x: ARRAY<STRUCT<Tier: BIGINT, `a"b`: BOOLEAN, tier: DOUBLE>>>'),
]


def _merge(spark, docs):
    df = spark.createDataFrame([("f", d) for d in docs], "g string, d string")
    found = merged_schemas(df, "d", ["g"])
    return found[0][-1] if found else SENTINEL


def test_merge_table(spark):
    for docs, want in CASES:
        got = _merge(spark, docs)
        assert schema_from_text(got) == schema_from_text(want), docs


def test_no_documents_gives_sentinel(spark):
    assert _merge(spark, []) == SENTINEL
    df = spark.createDataFrame([("f", None)], "g string, d string")
    assert merged_schemas(df, "d", ["g"]) == []
    assert type_text(merged_document_schema(df, "d")) == SENTINEL


def test_merge_ignores_partitioning_and_keeps_case(spark):
    docs = ['{"tier":"y"}', '{"Tier":"x"}', '{"a":1}'] * 5
    want = schema_from_text("STRUCT<Tier: STRING, a: BIGINT, tier: STRING>")
    for parts in (1, 3, 7):
        df = spark.createDataFrame([("f", d) for d in docs], "g string, d string").repartition(parts)
        assert schema_from_text(merged_schemas(df, "d", ["g"])[0][-1]) == want


def test_shape_reader_round_trip(spark):
    df = spark.createDataFrame([('{"a-b":[{"x y":1.5}],"c":null,"d":{},"e":[]}',)], "d string")
    text = df.select(document_shape(F.col("d"))).first()[0]
    assert type_text(read_shape(text)) == (
        "STRUCT<`a-b`: ARRAY<STRUCT<`x y`: DECIMAL(2,1)>>, c: VOID, d: STRUCT<>, e: ARRAY<VOID>>")


def test_type_text_round_trip():
    text = "STRUCT<`a-b`: ARRAY<STRUCT<`x y`: DOUBLE>>, c: BOOLEAN>"
    assert type_text(DataType.fromDDL(text)) == text


def test_running_merge_equals_one_aggregate(spark):
    docs = ['{"a":1,"n":null}', '{"a":2.5}', '{"b":{"x":[]}}', '{"b":{"x":[1]},"n":"s"}',
            '{"c":{}}', '{"c":{"k":true}}', '{"d":1}', '{"d":"x"}']
    df = spark.createDataFrame([("f", d) for d in docs], "g string, d string")
    whole = normalize_type(raw_merged_shapes(df, "d", ["g"])[("f",)])
    running = None
    for chunk in (docs[:3], docs[3:5], docs[5:]):
        part = spark.createDataFrame([("f", d) for d in chunk], "g string, d string")
        running = merge_variant_types(running, raw_merged_shapes(part, "d", ["g"])[("f",)])
    assert normalize_type(running) == whole


def test_leaf_paths():
    assert leaf_paths(DataType.fromDDL("STRUCT<a: STRUCT<b: INT, c: ARRAY<STRUCT<d: INT>>>, e: INT>")) == 3


def test_paths_of_deeply_nested_documents(spark):
    deep = '{"a":' * 12 + '[1,{"b":"x{["}]' + "}" * 12
    docs = spark.createDataFrame([(deep,), ("{}",), (None,)], "d string").select(F.try_parse_json("d").alias("doc"))
    found = {(r.path, r.member, r.kind) for r in json_nodes(docs, "doc", []).collect()}
    top = ".".join("a" * 12)
    assert {(top, True, "array"), (f"{top}[]", False, "integer"), (f"{top}[].b", True, "string")} <= found
    assert len(found) == 15
    assert json_nodes(docs.where("doc is null"), "doc", []).count() == 0


def test_names_are_found_in_one_pass_over_long_quoted_documents(spark):
    # Made-up documents: a long text full of quotes next to names that differ only by case.
    quoted = json.dumps(json.dumps({"x": ['"'] * 20000}))
    docs = ['{"t":%s,"x":[{"Tier":1},{"Other":2}]}' % quoted] * 4
    started = time.monotonic()
    assert _merge(spark, docs) == "STRUCT<t: STRING, x: ARRAY<STRUCT<Other: BIGINT, Tier: BIGINT>>>"
    assert _merge(spark, ['{"t":%s,"x":[{"Tier":1},{"tier":2}]}' % quoted]) == (
        "STRUCT<t: STRING, x: ARRAY<STRUCT<Tier: BIGINT, tier: BIGINT>>>")
    assert time.monotonic() - started < 30
