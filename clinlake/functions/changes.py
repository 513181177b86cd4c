"""Decoding of change records: topic names, change envelopes and row images.

A change record carries UTF-8 JSON bytes: the key ``{"schema":…,"payload":{key
fields}}`` and the value envelope ``{"schema":…,"payload":{"before":…,
"after":…,"source":…,"op":…,"ts_ms":…}}``.  A delete is followed by a
tombstone, a record whose value is null.  All decoding uses Spark's JSON
functions, so it runs inside the JVM for batch and streaming inputs alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Operation codes of a change envelope: create, update, delete, read (snapshot).
OPERATIONS = ["c", "u", "d", "r"]

# Row images of the captured tables, as far as the jobs read them.  Times are
# epoch milliseconds and dates epoch days, as the capture connector writes them.
PATIENT_IMAGE = "patient_id bigint, date_created bigint, allergy_status string, creator bigint"
PERSON_IMAGE = "person_id bigint, gender string, birthdate bigint"
OBS_IMAGE = ("obs_id bigint, voided int, concept_id bigint, obs_datetime bigint, obs_group_id bigint, "
             "value_numeric double, value_coded bigint, value_text string")

# Generic envelope: the images stay JSON text, so any table can be decoded.
GENERIC_PAYLOAD = "before string, after string, op string, ts_ms bigint"


def envelope_schema(image_ddl: str) -> StructType:
    """Envelope whose ``after`` image is typed; ``schema`` and ``before`` stay JSON text."""
    return StructType.fromDDL(f"schema string, payload struct<before: string, after: struct<{image_ddl}>>")


def text(col: str = "value") -> Column:
    """Record bytes as UTF-8 text (null stays null)."""
    return F.col(col).cast("string")


def decode_after(image_ddl: str, value: Column | None = None) -> Column:
    """The typed ``payload.after`` struct; null value, malformed JSON or null after give nulls."""
    value = text() if value is None else value
    envelope = F.when(is_one_value(value), F.from_json(value, envelope_schema(image_ddl)))
    return envelope.getField("payload").getField("after")


def is_one_value(value: Column) -> Column:
    """Whether a text is one JSON value with nothing behind it, which JSON functions would overlook."""
    values = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    return F.coalesce(F.size(values) == 1, F.lit(False))


def topic_parts(col: str = "topic") -> Column:
    return F.split(F.col(col), r"\.")


def is_table_topic(col: str = "topic") -> Column:
    """Topics named server.database.table (three dot-separated parts)."""
    return F.size(topic_parts(col)) == 3


# Topic parts are read with ``get``, which gives null past the end, so a topic
# of another shape never fails a query, whatever order Spark evaluates in.

def server_of(col: str = "topic") -> Column:
    return F.get(topic_parts(col), 0)


def database_of(col: str = "topic") -> Column:
    return F.get(topic_parts(col), 1)


def table_of(col: str = "topic") -> Column:
    return F.get(topic_parts(col), 2)


def key_payload(col: str = "key") -> Column:
    """The record key's payload object as compact JSON text; null for a key that has none."""
    payload = F.get_json_object(text(col), "$.payload")
    return F.when(F.json_object_keys(payload).isNotNull(), payload)


def epoch_millis_to_time(col) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(col)


def epoch_millis_to_second(col) -> Column:
    """Epoch milliseconds to a time truncated to whole seconds (floor, also before 1970)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(col / F.lit(1000)).cast("bigint"))


def epoch_days_to_date(col) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(col.cast("int"))


def flag(col) -> Column:
    """A 0/1 flag of a row image as boolean: 1 true, 0 false, anything else null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == 1, F.lit(True)).when(col == 0, F.lit(False))
