"""Expressions for raw telemetry records and their hex packets.

A raw record is a Python-2 list repr such as ``[u'dev-8', u'1704067200', u'AA55...7F']``:
a device id, a sample time in epoch seconds (sometimes milliseconds) and a hex packet.

Packet layout, counted in bytes from 0 (two hex digits per byte):

====  ======================================================
0-3   header, not interpreted
4     reading type, a signed byte (``80`` is -128, ``FF`` is -1)
5-8   reading value, a little-endian IEEE-754 binary32
9     check byte, unsigned, stored but never verified
10+   ignored
====  ======================================================

Spark has no bit-cast from integer to float, so :func:`float32_from_bits` rebuilds the
value from sign, exponent and mantissa in double precision, which is exact for every
binary32 value, and then narrows to ``float``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import jvm_split, strip_wrapping_quotes, trim_control

# Whole hex pairs, at least ten bytes. \A and \z: '$' would let a trailing newline through.
HEX_PACKET = r"\A(?:[0-9A-Fa-f]{2}){10,}\z"
# An optional minus sign and decimal digits.
SIGNED_DIGITS = r"\A-?[0-9]+\z"

# Envelope error codes, in the order the checks run.
ERR_FIELD_COUNT = "field_count"
ERR_DEVICE_ID = "device_id"
ERR_SAMPLE_TIME = "sample_time"
ERR_PACKET = "packet"


def envelope_fields(value: Column, strict_compat: bool = False) -> Column:
    """A raw record split into its untrimmed fields, as an ``array<string>``.

    The default deletes the list brackets. ``strict_compat`` instead deletes every
    bracket, apostrophe and lower-case ``u`` anywhere in the record, which is how the
    original ingest cleaned records (so ``pump-u12`` becomes ``pmp-12``); it exists
    for parity checks.
    """
    cleaned = F.translate(value, "[]'u", "") if strict_compat else F.translate(value, "[]", "")
    return jvm_split(cleaned, ",")


def envelope_field(fields: Column, index: int, strict_compat: bool = False) -> Column:
    """Field ``index`` (0-based) of a split record, trimmed and, by default, unwrapped
    from ``u'...'`` or ``'...'``."""
    field = trim_control(F.get(fields, index))
    return field if strict_compat else strip_wrapping_quotes(field)


def envelope_error(count: Column, fields: list[Column]) -> Column:
    """The first failing check of a parsed record, or null when the record is valid."""
    device_id, sample_time, packet = fields
    return (
        F.when(count != 3, F.lit(ERR_FIELD_COUNT))
        .when(device_id == "", F.lit(ERR_DEVICE_ID))
        .when(
            ~sample_time.rlike(SIGNED_DIGITS) | sample_time.try_cast("bigint").isNull(),
            F.lit(ERR_SAMPLE_TIME),
        )
        .when(~packet.rlike(HEX_PACKET), F.lit(ERR_PACKET))
    )


def packet_payload(packet: Column) -> Column:
    """Bytes 4 to 9 of a hex packet as one 48-bit ``bigint`` (byte 4 highest), so a
    single hex conversion serves the type, the value and the check byte."""
    return F.conv(F.substring(packet, 9, 12), 16, 10).cast("bigint")


def payload_byte(payload: Column, index: int) -> Column:
    """Byte ``index`` (4 to 9) of a packet, unsigned, from :func:`packet_payload`."""
    return F.shiftright(payload, 8 * (9 - index)).bitwiseAND(0xFF)


def packet_byte(packet: Column, index: int) -> Column:
    """Byte ``index`` of a hex packet as an unsigned int (0-255)."""
    return F.conv(F.substring(packet, 2 * index + 1, 2), 16, 10).cast("int")


def signed_byte(unsigned: Column) -> Column:
    """Reinterpret an unsigned byte (0-255) as signed (-128 to 127)."""
    return unsigned - F.when(unsigned >= 128, F.lit(256)).otherwise(F.lit(0))


def value_bits_from_payload(payload: Column) -> Column:
    """Bytes 5-8 read little-endian as the 32 raw bits of the value, a ``bigint``."""
    return (
        F.shiftleft(payload_byte(payload, 8), 24)
        .bitwiseOR(F.shiftleft(payload_byte(payload, 7), 16))
        .bitwiseOR(F.shiftleft(payload_byte(payload, 6), 8))
        .bitwiseOR(payload_byte(payload, 5))
    )


def packet_value_bits(packet: Column) -> Column:
    """Bytes 5-8 of a hex packet read little-endian as the 32 raw bits of the value."""
    return value_bits_from_payload(packet_payload(packet))


def float32_from_bits(bits: Column) -> Column:
    """The IEEE-754 binary32 value of 32 raw bits, keeping -0.0, subnormals, infinities and NaN."""
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    magnitude = (
        F.when(exponent == 0, mantissa.cast("double") * F.lit(2.0**-149))
        .when(exponent == 255, F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .otherwise((mantissa + F.lit(1 << 23)).cast("double") * F.pow(F.lit(2.0), (exponent - 150).cast("double")))
    )
    negative = F.shiftright(bits, 31).bitwiseAND(1) == 1
    return F.when(negative, -magnitude).otherwise(magnitude).cast("float")
