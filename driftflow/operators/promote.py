"""Bronze: promote the merged rescued fields to typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from driftflow.functions.json import from_json_as_sent
from driftflow.operators.schema import promoted_names, schema_from_text

STRUCT_COLUMN = "struct_rescue"


def promotion_plan(rescue_schema: str, raw_columns: list[str]) -> tuple[StructType, StructType] | None:
    """(schema to parse with, same schema with collision-free names), or None
    for the sentinel ``STRING`` (nothing to promote)."""
    schema = schema_from_text(rescue_schema)
    if not isinstance(schema, StructType):
        return None
    names = promoted_names(schema.fieldNames(), raw_columns)
    renamed = StructType([StructField(n, f.dataType, True) for n, f in zip(names, schema.fields)])
    return schema, renamed


def promote_rescued(df: DataFrame, rescue_schema: str, source_col: str = "parsed_rescue",
                    raw_columns: list[str] | None = None) -> DataFrame:
    """Add ``struct_rescue`` parsed from ``source_col`` with ``rescue_schema``
    and each of its fields as a column; a no-op for the sentinel ``STRING``.

    A field whose name is taken (ignoring case) by a raw column or an earlier
    field is promoted as ``<name>_rescued``. The rename is a positional struct
    cast, so names differing only by case never meet in one resolution. A STRING
    field holds numbers as they were sent (``1.50``, ``1e5``).
    """
    plan = promotion_plan(rescue_schema, raw_columns if raw_columns is not None else df.columns)
    if plan is None:
        return df
    schema, renamed = plan
    parsed = from_json_as_sent(F.col(source_col), schema).cast(renamed)
    return df.withColumn(STRUCT_COLUMN, parsed).select("*", f"{STRUCT_COLUMN}.*")
