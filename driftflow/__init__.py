"""driftflow: Spark jobs for JSON feeds whose schema drifts over time.

Landed JSON lines are ingested incrementally against a frozen base schema;
fields that do not fit are rescued into a side column, JSON quoted inside
strings is unwrapped, the rescued shapes are merged into one schema, and the
new fields are promoted to typed columns. Change records are then applied to
keyed tables as latest state (SCD1) or full history (SCD2).

Everything runs on the public DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
