"""Written intermediate tables and small array helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import run_folder, shuffles_dropped


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new table in the session's shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread instead of a recomputation,
    and gives the planner real sizes. Shuffle files go once the table is written, so the disk
    holds those of one step at a time.
    """
    path = run_folder(frame.sparkSession, name)
    with shuffles_dropped(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``starts[i], starts[i]+1, ...`` (``counts[i]`` of them) for every i, in order."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)
