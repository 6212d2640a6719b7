"""Unwrap JSON quoted inside strings at every depth until nothing changes.

Built-in variant functions cannot rewrite a tree of unknown depth, so this
one step runs as a vectorized (Arrow-batched) pandas UDF. Everything around
it - selecting valid lines, extracting paths - stays in Spark SQL.
"""

from __future__ import annotations

import json
import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIXPOINT_TYPE = StructType([StructField("rounds", IntegerType()),
                            StructField("unwrapped", StringType())])


def _reject_duplicates(pairs):
    seen = {}
    for key, value in pairs:
        if key in seen:
            raise ValueError("duplicate member")
        seen[key] = value
    return seen


def _reject_constant(name):
    raise ValueError(f"invalid constant {name}")


def _fraction(text: str):
    """A number with a fraction or exponent; one too large for a double stays exact as an integer."""
    value = float(text)
    return value if math.isfinite(value) else int(Decimal(text))


def _loads(text: str):
    return json.loads(text, object_pairs_hook=_reject_duplicates, parse_constant=_reject_constant,
                      parse_float=_fraction)


def _dumps(node) -> str:
    """JSON text of ``node``; characters are escaped only where half of a pair cannot be written."""
    text = json.dumps(node, separators=(",", ":"), ensure_ascii=False)
    try:
        text.encode()
    except UnicodeEncodeError:
        text = json.dumps(node, separators=(",", ":"))
    return text


def _quoted_container(text: str):
    """Parsed value if ``text`` is in full one JSON object or array, else None."""
    stripped = text.strip()
    if not stripped or stripped[0] not in "{[":
        return None
    try:
        value = _loads(stripped)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, (dict, list)) else None


def _one_round(node):
    """Replace strings of the current tree that hold containers; returns (node, changed).
    Values produced in this round are not descended into until the next round."""
    if isinstance(node, str):
        parsed = _quoted_container(node)
        return (parsed, True) if parsed is not None else (node, False)
    if isinstance(node, dict):
        changed = False
        out = {}
        for key, value in node.items():
            out[key], hit = _one_round(value)
            changed = changed or hit
        return out, changed
    if isinstance(node, list):
        changed = False
        out = []
        for value in node:
            new, hit = _one_round(value)
            out.append(new)
            changed = changed or hit
        return out, changed
    return node, False


def unwrap_to_fixpoint(text: str | None) -> tuple[int | None, str | None]:
    if text is None:
        return None, None
    try:
        node = _loads(text)
    except (ValueError, RecursionError):
        return None, None
    rounds = 0
    while True:
        node, changed = _one_round(node)
        if not changed:
            break
        rounds += 1
    return rounds, _dumps(node)


@F.pandas_udf(FIXPOINT_TYPE)
def _fixpoint_udf(texts: pd.Series) -> pd.DataFrame:
    results = [unwrap_to_fixpoint(t) for t in texts]
    return pd.DataFrame({
        "rounds": pd.array([r[0] for r in results], dtype="Int32"),
        "unwrapped": [r[1] for r in results],
    })


def unwrap_fixpoint(text: Column) -> Column:
    """``struct<rounds, unwrapped>``: rounds that changed something and the final document."""
    return _fixpoint_udf(text)
