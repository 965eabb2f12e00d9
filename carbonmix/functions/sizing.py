"""Scale the number of tasks with data volume to keep per-task memory bounded."""

import math

from pyspark.sql import SparkSession


def estimate_num_tasks(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count needed for about `rows_per_task` rows per task, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))
