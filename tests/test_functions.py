"""Column expressions on small hand-made rows, including odd ones."""

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.packets import float32_from_bits
from tidewater.functions.text import jvm_split, one_decimal_label, strip_wrapping_quotes, trim_control
from tidewater.functions.timeparts import epoch_seconds_floor, floor_to_seconds
from tidewater.functions.uuids import is_uuid, time_based_uuid
from tidewater.operators.records import decode_packets, format_labels, parse_envelopes, stamp_clicks

# Packets and the values Python's struct.unpack('<bfB', bytes 4-9) gives for them.
PACKET_VECTORS = [
    ("AA55010201000048417F", 1, 12.5, 127),
    ("AA55010202000070C0FF", 2, -3.75, 255),
    ("AA550102800000803F00", -128, 1.0, 0),
    ("AA550102FFCDCCCC3D80", -1, 0.10000000149011612, 128),
    ("AA550102030100000001", 3, 1.401298464324817e-45, 1),
    ("AA550102040000807F02", 4, math.inf, 2),
    ("AA550102050000C07F03", 5, math.nan, 3),
    ("AA550102010000008004", 1, -0.0, 4),
]


def _same_float(a, b):
    if math.isnan(b):
        return math.isnan(a)
    return a == b and math.copysign(1.0, a) == math.copysign(1.0, b)


def test_packet_vectors(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PACKET_VECTORS], "packet string")
    rows = {r["packet"]: r for r in decode_packets(df).collect()}
    for packet, dtype, value, crc in PACKET_VECTORS:
        r = rows[packet]
        assert r["data_type"] == dtype and r["data_crc"] == crc
        assert _same_float(r["data_value"], value), (packet, r["data_value"], value)


def test_lower_case_and_long_packets(spark):
    df = spark.createDataFrame([("aa55010201000048417f",), ("AA55010201000048417F" + "00" * 40,)], "packet string")
    assert [(r.data_type, r.data_value, r.data_crc) for r in decode_packets(df).collect()] == [(1, 12.5, 127)] * 2


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=50))
def test_float32_matches_struct_unpack(spark, bits):
    df = spark.createDataFrame([(b,) for b in bits], "bits bigint")
    got = [r[0] for r in df.select(float32_from_bits(F.col("bits"))).collect()]
    for b, g in zip(bits, got):
        want = struct.unpack("<f", struct.pack("<I", b))[0]
        assert _same_float(g, want), (hex(b), g, want)


def _parse(spark, values, strict=False):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, value string")
    return [tuple(r)[2:] for r in parse_envelopes(df, "value", strict).orderBy("seq").collect()]


def test_envelopes(spark):
    # Made-up raw records covering each rule.
    rows = _parse(
        spark,
        [
            "[u'dev-8', u'1704067200', u'AA55010201000048417F']",
            "['pump-u1', '1704067200000', 'aa55010201000048417f']",
            " [u'gw-main-u07' ,  u'-5' , u'AA55010201000048417F',] \n",
            "[u'a', u'1', u'AA55010201000048417F',]",
            "[u'dev', u'1']",
            "[u'a', u'1', u'AA55010201000048417F', u'x']",
            "",
            "PING",
            ",,,",
            "[u'', u'1', u'AA55010201000048417F']",
            "[u'd', u'1.5', u'AA55010201000048417F']",
            "[u'd', u'99999999999999999999', u'AA55010201000048417F']",
            "[u'd', u'1', u'AA55010201000048417']",
            "[u'd', u'1', u'AA550102010000zz417F']",
            "[u'd', u'1', u'AA55010201000048417F\n']",
        ],
    )
    assert rows[0] == ("dev-8", 1704067200, "AA55010201000048417F", None)
    assert rows[1] == ("pump-u1", 1704067200000, "aa55010201000048417f", None)
    # The trailing " \n" after the last comma is a fourth, non-empty field.
    assert rows[2] == (None, None, None, "field_count")
    assert rows[3] == ("a", 1, "AA55010201000048417F", None)
    errors = [r[3] for r in rows[4:]]
    assert errors == [
        "field_count", "field_count", "field_count", "field_count", "field_count",
        "device_id", "sample_time", "sample_time", "packet", "packet", "packet",
    ]
    # A newline inside the quotes stays after the wrapper is stripped, so the packet fails.
    assert rows[-1][3] == "packet"


def test_strict_compat_deletes_every_u(spark):
    rows = _parse(spark, ["[u'pump-u12', u'1704067200', u'AA55010201000048417F']"], strict=True)
    assert rows[0][:2] == ("pmp-12", 1704067200)


def test_jvm_split(spark):
    df = spark.createDataFrame([("1,a, a,,b,,",), ("",), (",,",), ("a  b ",), (None,)], "s string")
    got = [r[0] for r in df.select(jvm_split(F.col("s"), ",")).collect()]
    assert got[:3] == [["1", "a", " a", "", "b"], [""], []]
    assert got[4] is None
    words = df.select(jvm_split(F.col("s"), " ")).collect()[3][0]
    assert words == ["a", "", "b"]


def test_trim_and_quotes(spark):
    df = spark.createDataFrame([("\x00 \tx y\n",), ("u'a'",), ("'b'",), ("u'",), ("''",), ("uu'c'",)], "s string")
    assert df.select(trim_control("s")).collect()[0][0] == "x y"
    assert [r[0] for r in df.select(strip_wrapping_quotes("s")).collect()[1:]] == ["a", "b", "u'", "", "uu'c'"]


def test_one_decimal_label_rounds_half_up(spark):
    df = spark.createDataFrame([(7.25,), (7.35,), (0.15,), (2.0,)], "x double")
    assert [r[0] for r in df.select(one_decimal_label("x")).collect()] == ["7.3", "7.4", "0.2", "2.0"]


def test_uuid_validation(spark):
    ok = "7d3f0c2a-5b1e-4c9a-8e21-0f6b2d9a4c11"
    # Made-up click values: valid, upper case, spaced, braced, prefixed, no hyphens, short groups.
    values = [ok, ok.upper(), f" {ok}", "{" + ok + "}", f"video:{ok}", ok.replace("-", ""), "1a-3-2-4-f0c1", "", "null"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_uuid(F.col("v"))).collect()] == [True, True] + [False] * 7


def test_time_based_uuid_fields(spark):
    import datetime as dt
    import uuid

    ts = dt.datetime(2025, 3, 1, 0, 2, 12, 283000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, 1), (ts, 2), (ts, 1)], "ts timestamp, seq bigint")
    ids = [r[0] for r in df.select(time_based_uuid(F.col("ts"), F.col("seq"))).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    u = uuid.UUID(ids[0])
    assert u.version == 1 and u.variant == uuid.RFC_4122
    assert u.time == int(ts.timestamp() * 1_000_000) * 10 + 0x01B21DD213814000


def test_stamp_clicks_rejects(spark):
    import datetime as dt

    ts = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, ts, "7D3F0C2A-5B1E-4C9A-8E21-0F6B2D9A4C11"), (2, ts, "undefined")], "seq bigint, arrived_at timestamp, value string")
    rows = stamp_clicks(df).orderBy("seq").collect()
    assert rows[0]["video_id"] == "7d3f0c2a-5b1e-4c9a-8e21-0f6b2d9a4c11" and rows[0]["error"] is None
    assert rows[1]["video_id"] is None and rows[1]["click_id"] is None and rows[1]["error"] == "video_id"


def test_format_labels(spark):
    df = spark.createDataFrame(
        [("Taxi Driver", "1976", None), ("A", "2001", ""), (None, "2001", "x")], "title string, added_date string, description string"
    )
    assert [r["label"] for r in format_labels(df).collect()] == [
        "Taxi Driver (1976) [No description]",
        "A (2001) []",
        None,
    ]


def test_instants_are_cut_exactly_in_any_year(spark):
    second = 10**6
    micros = [s * second + m for s in (-62_135_596_800, -3600, 0, 10_413_792_000 + 3599, 253_402_300_799) for m in (0, 1, 999_999)]
    cut = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.timestamp_micros("m").alias("t"))
    hour = F.unix_micros(floor_to_seconds("t", 3600)).alias("hour")
    for row in cut.select("m", hour, epoch_seconds_floor("t").alias("s")).collect():
        assert row.hour == row.m // (3600 * second) * 3600 * second and row.s == row.m // second
