import json


from driftflow.operators.ingest import parse_with_rescue
from driftflow.operators.promote import promote_rescued
from driftflow.operators.schema import promoted_names

from pyspark.sql.types import LongType, StructField, StructType

BASE = StructType([StructField("a", LongType()),
                   StructField("p", StructType([StructField("x", LongType())]))])

CASES = [
    ('{"a":1,"p":{"x":2}}', 1, 2, None),
    ('{"a":null}', None, None, None),
    ('{"a":1,"n":true}', 1, None, {"n": True}),
    ('{"a":"5"}', None, None, {"a": "5"}),
    ('{"A":1}', None, None, {"A": 1}),
    ('{"p":{"x":2,"y":3}}', None, 2, {"p": {"y": 3}}),
    ('{"p":"text"}', None, None, {"p": "text"}),
]


def _lines(spark, texts):
    return spark.createDataFrame([(f"f{i}", i, t) for i, t in enumerate(texts)],
                                 "file_path string, line_no int, value string")


def test_rescue_table(spark):
    raw = parse_with_rescue(_lines(spark, [c[0] for c in CASES]), BASE).orderBy("line_no")
    for row, (text, a, x, rescued) in zip(raw.collect(), CASES):
        assert row.a == a, text
        assert (row.p.x if row.p is not None else None) == x, text
        got = json.loads(row._rescued_data) if row._rescued_data else None
        assert got == rescued, text
        assert row._corrupt_record is None


def test_objects_taken_whole_are_told_from_those_with_leftovers(spark):
    """As many members as fields, or as many fields filled as members: only the names and values count."""
    cases = [
        ('{"a":1,"p":{}}', None),
        ('{"a":1,"p":null}', None),
        ('{"a":1,"P":{"x":2}}', {"P": {"x": 2}}),
        ('{"a":1,"p":{"X":2}}', {"p": {"X": 2}}),
        ('{"a":null,"b":2}', {"b": 2}),
        ('{"a":"no number","p":{"x":2}}', {"a": "no number"}),
        ('{"p":{"x":"no number"}}', {"p": {"x": "no number"}}),
        ("{}", None),
    ]
    rows = parse_with_rescue(_lines(spark, [text for text, _ in cases]), BASE).orderBy("line_no").collect()
    got = [json.loads(row._rescued_data) if row._rescued_data else None for row in rows]
    assert got == [rescued for _, rescued in cases]


def test_corrupt_lines_keep_text_and_null_columns(spark):
    bad = ["{x", "[1]", '{"a":1} x', ""]
    raw = parse_with_rescue(_lines(spark, bad), BASE).orderBy("line_no").collect()
    assert [r._corrupt_record for r in raw] == bad
    assert all(r.a is None and r.p is None and r._rescued_data is None for r in raw)


def test_parsed_rescue_unwraps_one_level(spark):
    texts = ['{"a":1,"q":"{\\"k\\":\\"[1]\\"}","z":"00501","n":"7"}']
    row = parse_with_rescue(_lines(spark, texts), BASE).first()
    assert json.loads(row.parsed_rescue) == {"q": {"k": "[1]"}, "z": "00501", "n": 7}


def test_promotion_renames_collisions(spark):
    texts = ['{"a":"5"}', '{"A":1,"b":2}', '{"p":{"x":2,"y":3}}']
    raw = parse_with_rescue(_lines(spark, texts), BASE)
    schema = "STRUCT<A: BIGINT, a: STRING, b: BIGINT, p: STRUCT<y: BIGINT>>"
    bronze = promote_rescued(raw, schema)
    # "A" takes "A_rescued", so "a" (which also collides) moves one suffix further
    # rather than produce two columns that differ only by case.
    assert bronze.columns[-4:] == ["A_rescued", "a_rescued_rescued", "b", "p_rescued"]
    rows = {r.line_no: r for r in bronze.collect()}
    assert rows[0].a_rescued_rescued == "5" and rows[1].A_rescued == 1
    assert rows[2].p_rescued.y == 3


def test_sentinel_schema_is_a_no_op(spark):
    raw = parse_with_rescue(_lines(spark, ['{"a":1}']), BASE)
    assert promote_rescued(raw, "STRING").columns == raw.columns


def test_promoted_names_order_and_case():
    assert promoted_names(["Loyalty_Tier", "activity", "loyalty_tier", "origin"],
                          ["activity", "customer_id"]) == [
        "Loyalty_Tier", "activity_rescued", "loyalty_tier_rescued", "origin"]


def test_expand_blob_schema_sources(spark):
    from pyspark.sql.types import StructType as ST
    from driftflow.operators.blob import blob_schema, expand_blob
    df = spark.createDataFrame([('{"a":1,"b":"x"}',), ('{"a":2,"c":true}',), ("oops",)], "v string")
    inferred = expand_blob(df, "v")
    assert inferred.columns == ["a", "b", "c"] and inferred.where("a = 2").first().c is True
    from_example = expand_blob(df, "v", example='{"a":0}')
    assert from_example.columns == ["a"]
    declared = expand_blob(df, "v", ST.fromJson(blob_schema(df, "v").jsonValue()))
    assert sorted(r.a for r in declared.collect() if r.a is not None) == [1, 2]


DEEP = "p ARRAY<STRUCT<a: BIGINT, s: STRING>>, q ARRAY<ARRAY<BIGINT>>, m MAP<STRING, BIGINT>, d DOUBLE"


def test_every_value_of_an_array_is_typed_or_rescued(spark):
    cases = [
        ('{"p":[{"a":7},{"a":null},null]}', None),
        ('{"p":[{"a":7},{"a":"5"}]}', ["p"]),
        ('{"p":[{"a":1.5}]}', ["p"]),
        ('{"p":[{"a":true}]}', ["p"]),
        ('{"p":[{"a":1,"b":2}]}', ["p"]),
        ('{"p":[{"a":1,"s":{"k":[1]}}]}', None),
        ('{"p":{"a":1}}', ["p"]),
        ('{"q":[[1,2],[],null]}', None),
        ('{"q":[[1,"2"],[3]]}', ["q"]),
        ('{"q":[1]}', ["q"]),
        ('{"m":{"x":1}}', None),
        ('{"m":{"x":1,"y":"2"}}', ["m"]),
        ('{"d":1,"p":[],"q":null}', None),
    ]
    schema = StructType.fromDDL(DEEP)
    rows = parse_with_rescue(_lines(spark, [text for text, _ in cases]), schema).orderBy("line_no").collect()
    for row, (text, names) in zip(rows, cases):
        sent = json.loads(text)
        got = json.loads(row._rescued_data) if row._rescued_data else None
        assert got == (None if names is None else {n: sent[n] for n in names}), text


def test_numbers_stay_as_sent(spark):
    sent = ['1.50', '1e5', '-0', '0.10', '12345678901234567890123456789012345678901234567890', '1.0E+2', '7']
    texts = [json.dumps({"a": 1, "quoted": n, "z": 'say "1.50", \\ 2.0'})[:-1]
             + f', "plain": {n}, "deep": {{"k": [{n}, "x"]}}, "blob": ' + json.dumps(f'{{"k": {n}}}') + "}" for n in sent]
    raw = parse_with_rescue(_lines(spark, texts), BASE)
    schema = "STRUCT<blob: STRUCT<k: STRING>, deep: STRUCT<k: ARRAY<STRING>>, plain: STRING, quoted: STRING, z: STRING>"
    rows = promote_rescued(raw, schema).orderBy("line_no").collect()
    for row, n, text in zip(rows, sent, texts):
        assert (row.blob.k, row.deep.k, row.plain, row.quoted) == (n, [n, "x"], n, n)
        assert row.z == 'say "1.50", \\ 2.0' and json.loads(row._rescued_data) == {
            k: v for k, v in json.loads(text).items() if k != "a"}


def test_numbers_keep_their_type_where_the_schema_has_one(spark):
    raw = parse_with_rescue(_lines(spark, ['{"x":1.50,"y":[{"n":2.50,"t":2.50}],"t":{"u":3.10}}']), BASE)
    row = promote_rescued(raw, "STRUCT<t: STRING, x: DOUBLE, y: ARRAY<STRUCT<n: DOUBLE, t: STRING>>>").first()
    assert (row.x, row.y[0].n, row.y[0].t, row.t) == (1.5, 2.5, "2.50", '{"u":3.10}')
