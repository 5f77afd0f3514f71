"""Writing result tables to shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from prodlytics.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned.

    Rows of a partition are brought together first, in several tasks if it is large, which avoids a small
    file from every task for every partition.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` (to ``path`` or a fresh run folder in shared storage) and read it back.

    The written table is the job's output and cuts the lineage: a lost executor
    re-reads the table instead of recomputing the whole plan.
    """
    target = path or run_dir(spark, name)
    write_table(df, target, partition_by)
    return spark.read.parquet(target)
