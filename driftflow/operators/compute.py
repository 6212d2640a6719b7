"""Computing expensive per-row columns exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated once per row.

    Catalyst substitutes projected expressions into later filters, so a
    filter on a parsed JSON field would parse the line again for every
    reference. Producing the columns from a one-element ``inline`` generator
    keeps the filter above them: the parse runs once and later operators read
    its result.

    The expressions stand in a projection below the generator, which Spark
    compiles; inside the generator they would be interpreted for every row.
    """
    made = {f"_computed_{name}": expr for name, expr in columns.items()}
    fields = [F.col(held).alias(name) for held, name in zip(made, columns)]
    staged = df.select("*", *[expr.alias(held) for held, expr in made.items()])
    return staged.select("*", F.inline(F.array(F.struct(*fields)))).drop(*made)
