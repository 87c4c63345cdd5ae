"""Declared schemas.  Nothing is ever inferred from data: a digit key read with
schema inference would become a number and lose its leading zeros."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, D, B = (T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(),
                     T.DoubleType(), T.BooleanType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Input tables.
CARD_EVENTS = struct(("seq", L), ("event_ts", TS), ("iban", S), ("amount", I))
ACCOUNTS = struct(("seq", L), ("event_ts", TS), ("iban", S), ("identifier", S))
SERVICE_REPLIES = struct(("iban", S), ("identifier", S), ("delay_ms", I))
ACCOUNT_FILE_LINES = struct(("line_id", L), ("file_name", S), ("line_no", I), ("line", S))
SERVICE_REQUESTS = struct(("request_id", L), ("requested_at", TS), ("iban", S), ("amount", I),
                          ("delay_ms", I), ("repeat_delay_ms", I))
JOB_LOG_LINES = struct(("line_id", L), ("logged_at", TS), ("level", S), ("logger", S),
                       ("thread", S), ("message", S))

TABLES = {
    "card_events": CARD_EVENTS,
    "accounts": ACCOUNTS,
    "service_replies": SERVICE_REPLIES,
    "account_file_lines": ACCOUNT_FILE_LINES,
    "job_log_lines": JOB_LOG_LINES,
    "service_requests": SERVICE_REQUESTS,
}

# Records of the enrichment jobs.
CARD = struct(("iban", S), ("amount", I))
ACCOUNT = struct(("iban", S), ("identifier", S))
ENRICHED = struct(("iban", S), ("amount", I), ("identifier", S))

# A card or account row tagged with its side, as one stream.
TAGGED = struct(("seq", L), ("event_ts", TS), ("iban", S), ("side", S), ("amount", I),
                ("identifier", S))


def extend(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with nullable ``fields`` appended (the original is untouched)."""
    out = T.StructType(list(schema.fields))
    for name, dtype in fields:
        out = out.add(name, dtype, True)
    return out
