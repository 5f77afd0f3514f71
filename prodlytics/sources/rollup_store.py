"""Date-partitioned rollup tables with range replacement.

A rollup table is Parquet partitioned by ``dt_date`` (the UTC date of the minute
``dt``). Replacing a time range keeps the stored rows of the affected dates that lie
outside the range, adds the recomputed rows, stages the result, and overwrites only
those date partitions (dynamic partition overwrite). Staging first matters: the
partitions being overwritten are also read, so the new content must be written out
before the overwrite starts. Running the same range twice leaves the same table.

A date that is left without rows is overwritten by an empty partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from prodlytics.functions.timeparts import utc_date, utc_timestamp
from prodlytics.session import run_dir

PARTITION = "dt_date"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_range(spark: SparkSession, new_rows: DataFrame, path: str, start, end) -> None:
    """Replace rows with ``dt`` in ``[start, end]`` of the table at ``path`` by ``new_rows``.

    ``start`` and ``end`` are UTC ``yyyy-MM-dd HH:mm:ss`` strings of whole minutes.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    new = new_rows.withColumn(PARTITION, utc_date("dt"))
    cols = new.columns
    touched = None
    if _exists(spark, path):
        old = spark.read.parquet(path)
        dates = new.select(PARTITION).distinct()
        span_dates = old.where(F.col(PARTITION).between(utc_date(lo), utc_date(hi))) \
            .select(PARTITION).distinct()
        touched = dates.unionByName(span_dates).distinct()
        kept = (old.join(touched, PARTITION, "left_semi")
                .where(~F.col("dt").between(lo, hi)).select(*cols))
        content = kept.unionByName(new)
    else:
        content = new
    stage = run_dir(spark, "rollup_stage")
    content.write.mode("overwrite").partitionBy(PARTITION).parquet(stage)
    staged = spark.read.schema(content.schema).parquet(stage).select(*cols)
    filled = staged.select(PARTITION).distinct()
    if touched is not None:
        emptied = [r[0] for r in touched.join(filled, PARTITION, "left_anti").collect()]
    else:  # a new table without rows still needs its columns
        emptied = [str(start)[:10]] if filled.isEmpty() else []
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))
    for date in emptied:  # at most one per date of the range
        staged.drop(PARTITION).limit(0).write.mode("overwrite").parquet(f"{path}/{PARTITION}={date}")
