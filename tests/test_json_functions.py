import json

import pytest
from pyspark.sql import functions as F

from driftflow.functions.json import (
    json_document, line_kind, object_members, unwrap_json_text, variant_kind,
)
from driftflow.functions.fixpoint import unwrap_to_fixpoint


def _kinds(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    doc = json_document(F.col("v"))
    out = df.select("v", line_kind(doc, object_members(doc)).alias("k")).collect()
    return {r.v: r.k for r in out}


def test_line_kinds(spark):
    got = _kinds(spark, ['{"a":1}', '  {"a": 1}  ', '[1]', '"s"', '42', 'null', '{"a":1} x',
                         '12 Main St', '{"a":1,"a":2}', '', '{x', '{"a":1', '{"a":NaN}',
                         '{"a":1},{"b":2}', '{"a":1}]'])
    assert got['{"a":1}'] == "object" and got['  {"a": 1}  '] == "object"
    for text in ['[1]', '"s"', '42', 'null']:
        assert got[text] == "not_object", text
    for text in ['{"a":1} x', '12 Main St', '{"a":1,"a":2}', '', '{x', '{"a":1', '{"a":NaN}',
                 '{"a":1},{"b":2}', '{"a":1}]']:
        assert got[text] == "malformed", text


UNWRAP_CASES = [
    ('{"a":"{\\"b\\":1}"}', {"a": {"b": 1}}),
    ('{"a":"[1,2]","b":"{}"}', {"a": [1, 2], "b": {}}),
    ('{"a":"42","b":"true","c":"null"}', {"a": 42, "b": True, "c": None}),
    ('{"a":"{\\"b\\":\\"[1]\\"}"}', {"a": {"b": "[1]"}}),
    ('{"a":"12 Main St","b":"true story","c":"00501","d":"","e":"1,2"}',
     {"a": "12 Main St", "b": "true story", "c": "00501", "d": "", "e": "1,2"}),
    ('{"a":{"b":"[1]"}}', {"a": {"b": "[1]"}}),
]


def test_unwrap_one_level(spark):
    df = spark.createDataFrame([(t,) for t, _ in UNWRAP_CASES], "v string")
    got = [json.loads(r.u) for r in df.select(unwrap_json_text(F.col("v")).alias("u")).collect()]
    assert got == [want for _, want in UNWRAP_CASES]


def test_unwrap_leaves_other_text_unchanged(spark):
    texts = ["{x", "[1]", ""]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "v string")
    got = [r.u for r in df.select(unwrap_json_text(F.col("v")).alias("u")).collect()]
    assert got == texts + [None]


def test_variant_kinds(spark):
    df = spark.createDataFrame([('{"s":"x","i":1,"f":1.5,"d":1e3,"b":true,"o":{},"a":[],"n":null}',)],
                               "v string")
    members = object_members(F.parse_json("v"))
    row = df.select(*[variant_kind(members[k]).alias(k) for k in "sifdboan"]).first()
    assert row.asDict() == {"s": "string", "i": "integer", "f": "fraction", "d": "fraction",
                            "b": "boolean", "o": "object", "a": "array", "n": "null"}


@pytest.mark.parametrize("text, rounds, doc", [
    ('{"a":"{\\"b\\":\\"[1]\\"}"}', 2, {"a": {"b": [1]}}),
    ('{"a":"42","b":"x"}', 0, {"a": "42", "b": "x"}),
    ('{"m":"{\\"r\\":\\"{\\\\\\"p\\\\\\":\\\\\\"p3\\\\\\"}\\"}"}', 2, {"m": {"r": {"p": "p3"}}}),
    ('{"l":["{\\"x\\":1}", "7"]}', 1, {"l": [{"x": 1}, "7"]}),
])
def test_fixpoint_rounds(text, rounds, doc):
    got_rounds, got = unwrap_to_fixpoint(text)
    assert got_rounds == rounds and json.loads(got) == doc


def test_fixpoint_udf_runs_in_spark(spark):
    from driftflow.functions.fixpoint import unwrap_fixpoint
    df = spark.createDataFrame([('{"a":"{\\"b\\":1}"}',), (None,)], "v string")
    rows = df.select(unwrap_fixpoint(F.col("v")).alias("u")).collect()
    assert rows[0].u.rounds == 1 and json.loads(rows[0].u.unwrapped) == {"a": {"b": 1}}
    assert rows[1].u.rounds is None


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_unwrap_given_number_of_levels(spark, depth):
    inner = json.dumps({"b": "[1, \"[2]\"]", "c": {"d": "{\"e\": \"7\"}"}})
    text = json.dumps({"a": inner, "n": {"m": "[\"3\"]"}, "l": ["[4]", "x"], "s": "00501", "z": None})
    expected = {
        1: {"a": json.loads(inner), "n": {"m": "[\"3\"]"}, "l": ["[4]", "x"], "s": "00501", "z": None},
        2: {"a": {"b": [1, "[2]"], "c": {"d": "{\"e\": \"7\"}"}}, "n": {"m": ["3"]}, "l": [[4], "x"], "s": "00501", "z": None},
        3: {"a": {"b": [1, [2]], "c": {"d": {"e": "7"}}}, "n": {"m": [3]}, "l": [[4], "x"], "s": "00501", "z": None},
    }[depth]
    rows = spark.createDataFrame([(text,), ("{x",)], "v string").select(unwrap_json_text(F.col("v"), depth=depth).alias("u"))
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [json.loads(rows.first()["u"]), rows.collect()[1]["u"]] == [expected, "{x"]


def test_only_whole_documents_are_unwrapped(spark):
    cases = {" 42 ": "42", "-15e1": "-150.0", " null": "null", "true ": "true", "[1]": "[1]", '"q"': '"q"',
             "nullx": '"nullx"', "1-2": '"1-2"', "true false": '"true false"', "-": '"-"', "+5": '"+5"', "": '""'}
    rows = spark.createDataFrame([(json.dumps({"a": text}), want) for text, want in cases.items()], "doc string, want string")
    for row in rows.select("want", unwrap_json_text(F.col("doc")).alias("got")).collect():
        assert row.got == '{"a":%s}' % row.want
