"""tidewater: Spark-native jobs for device telemetry and a video catalogue.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  column expressions (packet decoding, JVM-style splitting, UUIDs, labels)
* ``sources``    scans of tables and raw text, streaming sources, keyed sinks and upserts
* ``operators``  filters, joins, aggregates, top-k, set operations and table layout
* ``streaming``  windowed and running counts, stream joins, checkpointed ingest
* ``plans``      the named jobs that read a folder of tables and compose the above
"""

__version__ = "0.1.0"
