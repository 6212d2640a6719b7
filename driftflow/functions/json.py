"""JSON text and variant helpers.

Text is parsed once into a ``VARIANT``; all structure checks, rescue and
unwrapping then run on the variant with built-in expressions, so they stay in
the JVM and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

MEMBERS_TYPE = "map<string,variant>"
ENTRY_TYPE = "array<struct<key:string,value:variant>>"


# Parsers rewrite numbers (1.50 as 1.5, 1e5 as 100000.0). To keep them as sent, numbers are
# first turned into strings that begin with this character, and back afterwards.
_MARK = "\ue000"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
# The begin of a value with a number that a parser may write differently: with a point, an exponent, a
# signed zero or many digits. Addresses such as 10.0.0.7 are no such numbers.
_REWRITTEN = r'[:,\["]\s*+-?(?:[0-9]++(?:\.[0-9]++(?!\.)|[eE])|(?<=-)0(?![0-9.])|[0-9]{39})'
# Texts that hold characters needed for marking are parsed as they are.
_UNMARKABLE = r"[\x01\x02\ue000]|\\u[eE]000"


def numbers_differ(text: Column) -> Column:
    """Whether JSON text may hold numbers, quoted or not, that a parser would write differently."""
    return text.rlike(_REWRITTEN) & ~text.rlike(_UNMARKABLE)


def mark_numbers(text: Column) -> Column:
    """JSON text with every number outside strings as a marked string of its digits."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(plain, '"'), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, _NUMBER, f'"{_MARK}$0"')).otherwise(part))
    joined = F.array_join(parts, '"')
    return F.replace(F.replace(joined, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def unmark_numbers(text: Column) -> Column:
    """Undo :func:`mark_numbers` in JSON text, or in the text of a single marked number."""
    return F.regexp_replace(F.regexp_replace(text, f'"{_MARK}([^"]*)"', "$1"), f"^{_MARK}", "")


def _as_texts(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _as_texts(f.dataType)) for f in dtype.fields])
    return ArrayType(_as_texts(dtype.elementType)) if isinstance(dtype, ArrayType) else StringType()


def _numbered(dtype: DataType) -> DataType:
    """The same type with fields named by position, since names may differ only by case."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f"f{i}", _numbered(f.dataType)) for i, f in enumerate(dtype.fields)])
    return ArrayType(_numbered(dtype.elementType)) if isinstance(dtype, ArrayType) else dtype


def _holds_text(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_holds_text(f.dataType) for f in dtype.fields)
    return _holds_text(dtype.elementType) if isinstance(dtype, ArrayType) else isinstance(dtype, StringType)


def _with_texts(typed: Column, texts: Column, dtype: DataType) -> Column:
    """``typed`` with its strings taken from ``texts``, the same value parsed from marked text.
    All fields are named by position."""
    if not _holds_text(dtype):
        return typed
    if isinstance(dtype, StructType):
        fields = [_with_texts(typed.getField(f.name), texts.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(typed.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.zip_with(typed, texts, lambda a, b: _with_texts(a, b, dtype.elementType))
    return unmark_numbers(texts)


def from_json_as_sent(text: Column, schema: StructType) -> Column:
    """``from_json`` whose STRING fields, at any depth, hold numbers exactly as the text has them."""
    parsed = F.from_json(text, schema)
    if not _holds_text(schema):
        return parsed
    marked, own = _as_texts(schema), _numbered(schema)
    both = F.array(F.struct(parsed.cast(own).alias("typed"),
                            F.from_json(mark_numbers(text), marked).cast(_numbered(marked)).alias("texts")))
    exact = F.transform(both, lambda b: _with_texts(b["typed"], b["texts"], own))[0]
    return F.when(numbers_differ(text), exact.cast(schema)).otherwise(parsed)


def json_document(text: Column) -> Column:
    """The variant of ``text`` when it holds exactly one JSON document, else NULL.

    ``try_parse_json`` stops at the end of the first document and ignores
    what follows (``'12 Main St'`` would parse as ``12``). Wrapping the text
    as ``[<text>,"<md5 of text>"]`` and requiring element 1 to be that digest
    rejects trailing text, truncation and empty input, because the text cannot
    contain its own digest. Duplicate member names and ``NaN`` are invalid.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    # A one-element array gives the parsed text a name, so that it is parsed once.
    return F.transform(F.array(F.struct(wrapped.alias("parsed"), digest.alias("digest"))), lambda w: F.when(
        F.try_variant_get(w["parsed"], "$[1]", "string") == w["digest"], F.variant_get(w["parsed"], "$[0]", "variant")))[0]


def object_members(doc: Column) -> Column:
    """``map<string,variant>`` of a JSON object; NULL for any other document."""
    return F.try_variant_get(doc, "$", MEMBERS_TYPE)


def line_kind(doc: Column, members: Column) -> Column:
    """``object``, ``not_object`` (one valid non-object document) or ``malformed``."""
    return (F.when(members.isNotNull(), F.lit("object"))
            .when(doc.isNotNull(), F.lit("not_object"))
            .otherwise(F.lit("malformed")))


def variant_kind(value: Column) -> Column:
    """JSON kind of a variant: string, integer, fraction, boolean, object, array or null."""
    shape = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(shape == "STRING", F.lit("string"))
            .when(shape.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(shape.startswith("DECIMAL") & shape.endswith(",0)"), F.lit("integer"))
            .when(shape.startswith("DECIMAL") | shape.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
            .when(shape == "BOOLEAN", F.lit("boolean"))
            .when(shape.startswith("OBJECT"), F.lit("object"))
            .when(shape.startswith("ARRAY"), F.lit("array"))
            .when(shape == "VOID", F.lit("null"))
            .otherwise(F.lit("string")))


# How every text that is a JSON document begins; scalars that are not strings are matched whole.
_MAY_BE_DOCUMENT = r'^\s*+(?:[\[{"]|(?:-?[0-9][-+.0-9eE]*+|true|false|null)\s*+$)'


def _quoted_document(value: Column, scalars: bool, marked: Column | None = None) -> Column:
    """The parsed document inside a JSON string member, or NULL to keep it."""
    is_string = F.schema_of_variant(value) == "STRING"
    text = F.try_variant_get(value, "$", "string")
    if marked is not None:
        alone = F.concat(F.lit(":"), text)  # a document that is just a number also begins a value
        text = F.when(marked & numbers_differ(alone), mark_numbers(text)).otherwise(text)
    inner = json_document(text)
    if not scalars:
        shape = F.schema_of_variant(inner)
        inner = F.when(shape.startswith("OBJECT") | shape.startswith("ARRAY"), inner)
    return F.when(is_string & F.try_variant_get(value, "$", "string").rlike(_MAY_BE_DOCUMENT), inner)


def unwrap_members(members: Column, scalars: bool = True, marked: Column | None = None, depth: int = 1) -> Column:
    """Replace each member whose value is a string holding one whole JSON
    document by that document.

    With ``scalars`` a quoted ``"42"`` becomes ``42`` and ``"null"`` becomes
    null; ``"00501"``, ``"12 Main St"``, ``""`` and ``"1,2"`` stay strings. ``depth`` says
    how many levels of members and elements are treated so: with 1 only the given members,
    with 2 also what lies directly in them. Where ``marked`` holds, numbers that a parser
    would rewrite come out as marked strings.
    """
    return F.transform_values(members, lambda _k, v: _unwrapped(v, scalars, marked, depth))


def _unwrapped(value: Column, scalars: bool, marked: Column | None, depth: int) -> Column:
    own = F.coalesce(_quoted_document(value, scalars, marked), value)
    if depth <= 1:
        return own

    def inside(doc: Column) -> Column:
        members, elements = object_members(doc), F.try_variant_get(doc, "$", "array<variant>")
        return (F.when(members.isNotNull(), F.to_variant_object(unwrap_members(members, scalars, marked, depth - 1)))
                .when(elements.isNotNull(), F.to_variant_object(
                    F.transform(elements, lambda e: _unwrapped(e, scalars, marked, depth - 1))))
                .otherwise(doc))
    # A one-element array gives the document a name, so that it is parsed once.
    return F.transform(F.array(own), inside)[0]


def unwrap_json_text(text: Column, scalars: bool = True, depth: int = 1) -> Column:
    """Unwrap ``depth`` levels of a JSON object held as text; other text is returned as is."""
    members = object_members(json_document(text))
    unwrapped = F.to_json(unwrap_members(members, scalars, depth=depth))
    return F.when(members.isNotNull(), unwrapped).otherwise(text)


def to_json_blob(*cols: str | Column) -> Column:
    """Serialize columns into one JSON object text, keeping NULL members at every depth."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
