"""Feed configuration and where each feed's tables live."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DataType, StructType

from driftflow.functions.times import parse_sequence


@dataclass(frozen=True)
class FeedSpec:
    """One configured feed: where it lands, how changes apply, its frozen schema."""

    feed: str
    source_path: str
    keys: tuple[str, ...]
    sequence_by: str
    sequence_format: str | None
    scd_type: int
    delete_when: str | None
    base_schema: str | None
    storage_root: str

    @classmethod
    def from_row(cls, row) -> "FeedSpec":
        return cls(row["feed"], row["source_path"], tuple(row["keys"]), row["sequence_by"],
                   row["sequence_format"], int(row["scd_type"]), row["delete_when"],
                   row["base_schema"], row["storage_root"])

    def sequence(self, text: Column) -> Column:
        return parse_sequence(text, self.sequence_format)


def load_specs(spark: SparkSession, path: str) -> dict[str, FeedSpec]:
    """Read the feed configuration table (one small row per feed)."""
    return {r["feed"]: FeedSpec.from_row(r) for r in spark.read.parquet(path).collect()}


def base_struct(ddl: str) -> StructType:
    """A base schema from its DDL text, e.g. ``a STRING, b INT``."""
    return DataType.fromDDL(ddl)


class FeedTables:
    """Locations of one feed's tables and checkpoints under ``base``/storage root."""

    def __init__(self, base: str, spec: FeedSpec):
        root = f"{base.rstrip('/')}/{spec.storage_root.strip('/')}"
        self.root = root
        self.feed = spec.feed
        self.raw = f"{root}/_raw_{spec.feed}"
        self.corrupt = f"{root}/_corrupt_{spec.feed}"
        self.schema = f"{root}/_schema_evol_{spec.feed}"
        self.base_schema = f"{root}/_base_schema_{spec.feed}.ddl"
        self.bronze_pointer = f"{root}/_bronze_current_{spec.feed}.txt"
        self.rejects = f"{root}/_rejects_{spec.feed}"
        self.next_pointer = f"{root}/_bronze_next_{spec.feed}.txt"
        self.seed = f"{root}/_seed_{spec.feed}"
        self.checkpoints = f"{root}/_checkpoints"

    def bronze(self, version: int) -> str:
        return f"{self.root}/bronze_{self.feed}/v{version}"

    def silver(self, version: int) -> str:
        return f"{self.root}/silver_{self.feed}/v{version}"

    def changes(self, version: int) -> str:
        return f"{self.root}/_changes_{self.feed}/v{version}"

    def checkpoint(self, stage: str, version: int | None = None) -> str:
        suffix = "" if version is None else f"_v{version}"
        return f"{self.checkpoints}/{stage}_{self.feed}{suffix}"
