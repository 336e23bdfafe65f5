"""String expressions that reproduce JVM ``String.split`` and ``String.trim`` semantics.

Spark's own ``split`` keeps trailing empty fields and its ``trim`` removes only spaces,
while the feeds and exports these jobs read were written for the JVM behaviour:
``split`` drops trailing empty fields (but an empty string is one empty field) and
``trim`` removes every character from U+0000 to U+0020.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to and including the space, as removed by the JVM's String.trim.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optional sign, digits with at most one decimal point and at least one digit, no exponent.
PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Trim characters U+0000 to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def strip_trailing(c: Column | str, sep: str) -> Column:
    """Remove every trailing occurrence of ``sep``."""
    col = _col(c)
    if len(sep) == 1:
        return F.rtrim(col, F.lit(sep))
    return F.regexp_replace(col, f"(?:{re.escape(sep)})+\\z", "")


def jvm_split(c: Column | str, sep: str) -> Column:
    """Split on a literal separator the way the JVM's ``String.split(sep)`` does.

    Trailing empty fields are dropped, an empty string gives one empty field and a
    string made only of separators gives no field. A null input gives null.
    """
    col = _col(c)
    stripped = strip_trailing(col, sep)
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def strip_wrapping_quotes(c: Column | str) -> Column:
    """Remove one wrapping ``u'...'`` or ``'...'`` around a whole field."""
    return F.regexp_replace(_col(c), r"(?s)\Au?'(.*)'\z", "$1")


def is_plain_decimal(c: Column | str) -> Column:
    """True for text such as ``4``, ``-3.5`` or ``4.``; false for ``4,5``, ``1e3`` or ``n/a``."""
    return _col(c).rlike(PLAIN_DECIMAL)


def one_decimal_label(c: Column | str) -> Column:
    """A number rounded half up to one decimal and written with one digit after the point."""
    return F.format_string("%.1f", F.round(_col(c), 1))
