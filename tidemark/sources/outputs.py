"""Results with several outputs: each row goes to the folder of its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_folder


def land_outputs(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``df`` in one pass, a folder for each value of the column ``output``.

    The folders (``<output>=<value>``) lie in a new folder of the shared work folder.
    Returns all rows as read from there, so a filter on ``output`` reads one of them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.partitionBy(output).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
