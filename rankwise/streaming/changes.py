"""Tables that streams keep current: each micro-batch adds a folder with the keys that it changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankwise.streaming.landing import run_available


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write all current rows of the changed keys; a repeated micro-batch replaces its own folder."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def keep_current(grouped: DataFrame, root: str, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Run a streaming aggregation over all that has arrived, then stop; a later call goes on from there.

    Its groups are held in the engine's checkpointed state. Each micro-batch writes
    what ``derive`` makes of the groups that it changed.
    """
    run_available(grouped, lambda rows, i: write_changes(derive(rows), f"{root}/changes", i), f"{root}/checkpoint", mode="update")


def changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything that :func:`keep_current` has written, with the number of its micro-batch in ``batch``."""
    write_changes(spark.createDataFrame([], schema), f"{root}/changes", -1)
    return spark.read.schema(f"{schema}, batch BIGINT").parquet(f"{root}/changes")
