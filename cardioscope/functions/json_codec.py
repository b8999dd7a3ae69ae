"""JSON message codec for survey records (Spark's own JSON parser and writer)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioscope.schema import ANSWER_FIELDS, MESSAGE_PAYLOAD_SCHEMA

PAYLOAD = "_payload"


def message_text(value: str | Column = "value") -> Column:
    """The message bytes read as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object ({} included)."""
    return F.from_json(text, "map<string,string>").isNotNull()


def decode_answers(df: DataFrame, value: str = "value", object_flag: bool = False) -> DataFrame:
    """Parse each message value against the 19 wire fields and flatten them.

    Field names match exactly and case-sensitively.  Text fields keep the
    value as sent (a bare NaN becomes the text "NaN" with its quotes, a number
    its raw text); double fields take JSON numbers and the strings NaN and
    +/-Infinity, anything else gives null for that field only.  A value that
    is not JSON gives null in all fields.  Also adds ``payload_record_id``
    (the payload's integer record_id), ``payload_collected_at`` (the time of the
    answers, as text) and, with ``object_flag``,
    ``is_object`` (true when the value is a JSON object; a second parse).
    """
    text = message_text(value)
    # Each message is parsed once, inside a one-row generator: filters on
    # the decoded fields then stay above the parse instead of being pushed
    # under it, where every predicate would parse the message again.
    parsed = df.select(
        *df.columns,
        F.inline(F.array(F.struct(
            F.from_json(text, MESSAGE_PAYLOAD_SCHEMA).alias(PAYLOAD),
            *([is_json_object(text).alias("is_object")] if object_flag else []),
        ))),
    )
    return parsed.select(
        *df.columns,
        *[F.col(f"{PAYLOAD}.`{wire}`").alias(name) for wire, name, _ in ANSWER_FIELDS],
        F.col(f"{PAYLOAD}.record_id").alias("payload_record_id"),
        F.col(f"{PAYLOAD}.collected_at").alias("payload_collected_at"),
        *(["is_object"] if object_flag else []),
    )


def encode_answers(wire_names: bool = True) -> Column:
    """One JSON object per row of the 19 answers; null fields are left out.

    Doubles are written in Java's shortest round-trip form and NaN as the
    string "NaN", so decoding gives back the same values.
    """
    return F.to_json(
        F.struct(*[F.col(name).alias(wire if wire_names else name) for wire, name, _ in ANSWER_FIELDS])
    )
