"""Named jobs over a folder of parquet tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the tables it needs
from ``folder`` and composes the operators of this package. Jobs whose work includes a
write (ingest, backfill, compaction) write under the session's checkpoint folder and
return the table they wrote, read back.
"""
