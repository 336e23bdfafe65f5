"""Reading tables, raw text and streams; writing keyed tables and upserts."""

from tidewater.sources.tables import (
    ensure_table,
    read_table,
    scan_table,
    scan_text,
    scan_typed,
    table_path,
)
from tidewater.sources.sinks import (
    copy_rows,
    latest_per_key,
    split_by_membership,
    upsert,
    upsert_nested,
    write_table,
)
from tidewater.sources.keyed_batches import read_batches, read_latest, write_batch
from tidewater.sources.streams import stream_lines, stream_table

__all__ = [
    "ensure_table",
    "read_table",
    "scan_table",
    "scan_text",
    "scan_typed",
    "table_path",
    "copy_rows",
    "latest_per_key",
    "split_by_membership",
    "upsert",
    "upsert_nested",
    "write_table",
    "read_batches",
    "read_latest",
    "write_batch",
    "stream_lines",
    "stream_table",
]
