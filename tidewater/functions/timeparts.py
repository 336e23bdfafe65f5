"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch (UTC hours, days...)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def epoch_seconds_floor(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(col)


_ORDER = "decimal(38,0)"
# 10**20 exceeds every bigint shifted to be non-negative (below 2**64), so the packed
# value orders first by instant, then by sequence.
_SEQ_SPAN = "100000000000000000000"
_SEQ_SHIFT = "9223372036854775808"


def instant_sequence_order(ts: Column | str, seq: Column | str) -> Column:
    """``(ts, seq)`` packed into one ``decimal(38,0)`` that sorts exactly like the pair.

    Microseconds times 10**20 plus ``seq + 2**63``. Aggregates such as ``max_by`` whose
    ordering is a fixed-width decimal keep their buffers in Spark's hash aggregate,
    where an ordering struct forces a sort-based aggregate.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    s = F.col(seq) if isinstance(seq, str) else seq
    micros = F.unix_micros(t).cast(_ORDER)
    shifted = s.cast(_ORDER) + F.lit(_SEQ_SHIFT).cast(_ORDER)
    return (micros * F.lit(_SEQ_SPAN).cast(_ORDER) + shifted).cast(_ORDER)
