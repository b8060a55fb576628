"""Landing areas that streams read.

Loaders land each batch as its own files; :func:`land_by_day` lays an
existing raw table out the same way (one directory per load day), which is
how a stream is backfilled from history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.schemas import DDL


def land_by_day(df: DataFrame, path: str, ts_col: str = "loaded_at") -> str:
    """Write ``df`` under ``path/load_day=YYYY-MM-DD/``: a small day in one file, a large one in several."""
    day = F.date_format(F.col(ts_col), "yyyy-MM-dd")
    (df.withColumn("load_day", F.coalesce(day, F.lit("unknown"))).hint("rebalance", F.col("load_day"))
     .write.mode("overwrite").partitionBy("load_day").parquet(path))
    return path


def read_landing_stream(spark: SparkSession, path: str, table: str | None = None, files_per_batch: int = 8,
                        schema: str | None = None) -> DataFrame:
    """A file stream over a landing area of ``table`` rows (explicit schema)."""
    ddl = schema if schema is not None else DDL[table]
    return (spark.readStream.schema(ddl + ", load_day STRING")
            .option("maxFilesPerTrigger", files_per_batch).parquet(path).drop("load_day"))


def run_available(stream: DataFrame, process, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is checkpointed, so a later call resumes where this one ended.
    """
    q = (stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
