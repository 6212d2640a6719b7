"""Column functions: pure ``Column -> Column`` expressions, batch or streaming."""

from driftflow.functions.json import (
    json_document, object_members, line_kind, variant_kind, unwrap_members,
    unwrap_json_text, to_json_blob,
)
from driftflow.functions.keys import format_key, parse_key
from driftflow.functions.times import parse_timestamp, format_timestamp, SEQUENCE_FORMAT
from driftflow.functions.hashing import seeded_hash, seeded_uniform

__all__ = [
    "json_document", "object_members", "line_kind", "variant_kind", "unwrap_members",
    "unwrap_json_text", "to_json_blob", "format_key", "parse_key", "parse_timestamp",
    "format_timestamp", "SEQUENCE_FORMAT", "seeded_hash", "seeded_uniform",
]
