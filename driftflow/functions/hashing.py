"""Repeatable pseudo-randomness from a seed and a row key.

``h = first 8 hex digits of md5('<seed>:<salt>:<key>')`` read as an unsigned
32-bit number. It depends only on its inputs, so results do not change with
partitioning, file layout or reruns, and the same arithmetic is easy to state
in SQL.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, functions as F

_SPAN = float(1 << 32)


def seeded_hash(seed: int | str, salt: str, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, salt: str, key: Column) -> Column:
    """A number in [0, 1) decided by seed, salt and key."""
    return seeded_hash(seed, salt, key) / F.lit(_SPAN)


def seeded_int(seed: int | str, salt: str, key: str = "") -> int:
    """Driver-side twin of :func:`seeded_hash` for run-level constants."""
    digest = hashlib.md5(f"{seed}:{salt}:{key}".encode("utf-8")).hexdigest()
    return int(digest[:8], 16)
