"""Comparison of a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "device_log", "videos", "videos_by_actor", "movies", "playlists_by_user", "ratings_by_video",
    "click_feed", "feed_lines", "title_lines", "catalog_csv", "featured_titles", "reading_types", "video_details",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return round(v, 9) if abs(v) < 1e12 else float(f"{v:.12g}")
    return v


def _as_utc(value, zone):
    """Spark hands timestamps to Python as naive times in the session time zone."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.replace(tzinfo=zone)
    if hasattr(value, "asDict"):
        return {name: _as_utc(v, zone) for name, v in value.asDict().items()}
    if isinstance(value, (list, tuple)):
        return type(value)(_as_utc(v, zone) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(df.sparkSession.conf.get("spark.sql.session.timeZone"))
    return [tuple(_norm(_as_utc(x, zone)) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_bag(left: list[tuple], right: list[tuple], context: str = ""):
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    assert len(a) == len(b), f"{context}: {len(a)} rows vs {len(b)} rows"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{context}: widths differ {x} vs {y}"
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-9), f"{context}: {x} != {y}"
            else:
                assert p == q, f"{context}: {x} != {y}"


def split_table(src_folder: str, name: str, dst_folder: str, parts: int, order: str = "seq", first: int | None = None) -> str:
    """Write table ``name`` as a folder of ``parts`` files in ``order``, oldest first,
    so a file stream reads it in several micro-batches. With ``first``, only the first
    that many files are written (the rest can be added later with ``offset``)."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by(order)
    target = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        _write_part(table, target, i, step)
    return target


def add_parts(src_folder: str, name: str, dst_folder: str, parts: int, start: int, order: str = "seq") -> None:
    """Write files ``start`` to ``parts - 1`` of a table split by :func:`split_table`."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by(order)
    step = -(-table.num_rows // parts)
    for i in range(start, parts):
        _write_part(table, os.path.join(dst_folder, f"{name}.parquet"), i, step)


def _write_part(table, target: str, i: int, step: int) -> None:
    import time

    import pyarrow.parquet as pq

    path = os.path.join(target, f"part-{i:04d}.parquet")
    pq.write_table(table.slice(i * step, step), path)
    stamp = time.time() - 1000 + i
    os.utime(path, (stamp, stamp))


def copy_table(src_folder: str, name: str, dst_folder: str) -> None:
    import shutil

    shutil.copy(os.path.join(src_folder, f"{name}.parquet"), os.path.join(dst_folder, f"{name}.parquet"))
