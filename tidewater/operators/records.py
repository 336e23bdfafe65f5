"""Record-level jobs: parse raw envelopes, decode packets, stamp clicks, format labels.

Each takes and returns a DataFrame, batch or streaming, and adds columns built only
from built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.packets import (
    envelope_error,
    envelope_field,
    envelope_fields,
    float32_from_bits,
    packet_payload,
    payload_byte,
    signed_byte,
    value_bits_from_payload,
)
from tidewater.functions.uuids import is_uuid, time_based_uuid


def parse_envelopes(df: DataFrame, column: str = "value", strict_compat: bool = False) -> DataFrame:
    """Add ``device_id``, ``sample_time``, ``packet`` and ``error`` from a raw record column.

    Valid rows have a null ``error``; invalid rows have null fields and the first
    failing check: ``field_count``, ``device_id``, ``sample_time`` or ``packet``.

    The record is split once. Its field count and three cleaned fields come out of
    ``inline`` over a one-element array: Catalyst keeps filters on generator output
    above the generator, so a later ``where(error IS NULL)`` reads these fields
    instead of copying the whole parse into the filter and running it twice.
    """
    split = df.withColumn("_fields", envelope_fields(F.col(column), strict_compat))
    parsed = F.struct(
        F.size("_fields").alias("_n"),
        *[envelope_field(F.col("_fields"), i, strict_compat).alias(f"_f{i + 1}") for i in range(3)],
    )
    parts = split.select(*df.columns, F.inline(F.array(parsed)))
    parts = parts.withColumn("error", envelope_error(F.col("_n"), [F.col("_f1"), F.col("_f2"), F.col("_f3")]))
    ok = F.col("error").isNull()
    return parts.select(
        *df.columns,
        F.when(ok, F.col("_f1")).alias("device_id"),
        F.when(ok, F.col("_f2").try_cast("bigint")).alias("sample_time"),
        F.when(ok, F.col("_f3")).alias("packet"),
        "error",
    )


def decode_packets(df: DataFrame, packet: str = "packet", keep_bits: bool = False) -> DataFrame:
    """Add ``data_type`` (signed byte 4), ``data_value`` (float32 of bytes 5-8, little-endian)
    and ``data_crc`` (unsigned byte 9) from a validated hex packet column.

    With ``keep_bits`` the raw 32 bits of the value are kept as ``value_bits``: grouping
    on them compares values bit-exactly, whereas Spark folds -0.0 into 0.0 in keys.
    Bytes 4 to 9 are converted from hex once and split with bit operations.
    """
    out = (
        df.withColumn("_payload", packet_payload(F.col(packet)))
        .withColumn("value_bits", value_bits_from_payload(F.col("_payload")))
        .withColumn("data_type", signed_byte(payload_byte(F.col("_payload"), 4).cast("int")))
        .withColumn("data_crc", payload_byte(F.col("_payload"), 9).cast("int"))
        .withColumn("data_value", float32_from_bits(F.col("value_bits")))
        .drop("_payload")
    )
    return out if keep_bits else out.drop("value_bits")


def stamp_clicks(df: DataFrame, value: str = "value", ts: str = "arrived_at", seq: str = "seq") -> DataFrame:
    """Validate a raw video UUID and give each click a deterministic version-1 id.

    Adds ``video_id`` (lower case), ``click_id`` and ``error`` (``'video_id'`` for an
    invalid value, with the other two null).
    """
    ok = is_uuid(F.col(value))
    return df.select(
        *df.columns,
        F.when(ok, F.lower(F.col(value))).alias("video_id"),
        F.when(ok, time_based_uuid(F.col(ts), F.col(seq))).alias("click_id"),
        F.when(~ok, F.lit("video_id")).alias("error"),
    )


def format_labels(
    df: DataFrame,
    title: str = "title",
    date: str = "added_date",
    description: str = "description",
    out: str = "label",
    default: str = "No description",
) -> DataFrame:
    """Add ``title (date) [description]``, with ``default`` for a null description.

    ``concat`` keeps a null title or date as a null label, where ``format_string``
    would print the word ``null``.
    """
    label = F.concat(
        F.col(title), F.lit(" ("), F.col(date), F.lit(") ["),
        F.coalesce(F.col(description), F.lit(default)), F.lit("]"),
    )
    return df.withColumn(out, label)
