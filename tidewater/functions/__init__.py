"""Column expressions shared by the batch and streaming jobs."""

from tidewater.functions.text import (
    jvm_split,
    one_decimal_label,
    strip_wrapping_quotes,
    trim_control,
    is_plain_decimal,
)
from tidewater.functions.packets import (
    envelope_error,
    envelope_field,
    envelope_fields,
    float32_from_bits,
    packet_byte,
    packet_payload,
    packet_value_bits,
    payload_byte,
    value_bits_from_payload,
    signed_byte,
)
from tidewater.functions.uuids import is_uuid, time_based_uuid
from tidewater.functions.timeparts import floor_to_seconds, epoch_seconds_floor

__all__ = [
    "jvm_split",
    "one_decimal_label",
    "strip_wrapping_quotes",
    "trim_control",
    "is_plain_decimal",
    "envelope_field",
    "envelope_fields",
    "envelope_error",
    "float32_from_bits",
    "packet_byte",
    "packet_payload",
    "packet_value_bits",
    "payload_byte",
    "value_bits_from_payload",
    "signed_byte",
    "is_uuid",
    "time_based_uuid",
    "floor_to_seconds",
    "epoch_seconds_floor",
]
