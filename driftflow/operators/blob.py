"""JSON blob columns: expand a column of JSON object texts into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from driftflow.operators.schema import merged_document_schema


def blob_schema(df: DataFrame, col: str, example: str | None = None) -> StructType:
    """The merged schema of every document in ``col`` (one aggregate job), or
    of the single ``example`` document when given."""
    if example is not None:
        df = df.sparkSession.createDataFrame([(example,)], f"`{col}` string")
    dtype = merged_document_schema(df, col)
    return dtype if isinstance(dtype, StructType) else StructType([])


def expand_blob(df: DataFrame, col: str, schema: StructType | None = None,
                example: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Parse ``col`` with ``schema`` (a fixed schema also works on streams),
    else with the schema of ``example``, else with one inferred over all rows,
    and lift its fields to columns next to ``keep``. Values that do not fit a
    field's type become NULL; texts that are not JSON objects give NULLs."""
    if schema is None:
        schema = blob_schema(df, col, example)
    parsed = F.from_json(F.col(col), schema)
    return df.select(*(keep or []), parsed.alias("_blob")).select(*(keep or []), "_blob.*")
