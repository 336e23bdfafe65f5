"""UUID expressions: validation of the canonical form and deterministic version-1 ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 36 characters: hex digits of either case in 8-4-4-4-12 groups.
CANONICAL_UUID = r"\A[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

# 100-nanosecond intervals from the Gregorian epoch (1582-10-15) to the Unix epoch.
GREGORIAN_OFFSET_100NS = 122_192_928_000_000_000


def is_uuid(c: Column) -> Column:
    """True when the text is exactly a canonical UUID, with no spaces, braces or prefix."""
    return c.rlike(CANONICAL_UUID)


def time_based_uuid(ts: Column, seq: Column) -> Column:
    """A lower-case RFC 4122 version-1 UUID for an event at ``ts`` with sequence ``seq``.

    The 60-bit timestamp is ``ts`` in 100 ns units since 1582-10-15 UTC. The 14-bit clock
    sequence and 48-bit node take bits 48-61 and 0-47 of ``seq``, so the id is a pure
    function of ``(ts, seq)``: a replay gives the same id, and distinct sequence numbers
    below 2**62 give distinct ids even at the same instant.
    """
    t = F.unix_micros(ts) * F.lit(10) + F.lit(GREGORIAN_OFFSET_100NS)
    time_low = t.bitwiseAND(0xFFFFFFFF)
    time_mid = F.shiftright(t, 32).bitwiseAND(0xFFFF)
    time_hi = F.shiftright(t, 48).bitwiseAND(0x0FFF)
    clock_seq = F.shiftright(seq, 48).bitwiseAND(0x3FFF).bitwiseOR(0x8000)
    node = seq.bitwiseAND(0xFFFFFFFFFFFF)
    return F.format_string("%08x-%04x-1%03x-%04x-%012x", time_low, time_mid, time_hi, clock_seq, node)
