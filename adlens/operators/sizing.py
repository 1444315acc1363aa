"""Estimate task counts from input size to keep per-task memory bounded."""

from math import ceil

from pyspark.sql import DataFrame

# Compressed input bytes per task. Grouping by string columns needs about 30x as much memory.
BYTES_PER_TASK = 6 << 20

# More tasks would produce too many shuffle blocks, so beyond this cap tasks spill instead.
MAX_TASKS = 50_000

_UNKNOWN_SIZE = 2**63 - 1


def estimate_task_count(*dfs: DataFrame) -> int:
    """Return the size-based task count for `dfs`, with a minimum of one task per core."""
    return max(
        estimate_tasks_by_size(*dfs),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def estimate_tasks_by_size(*dfs: DataFrame) -> int:
    """Estimate the task count for `dfs` from the size of their input data.

    Falls back to `spark.sql.shuffle.partitions` when Spark does not know the size.
    """
    n_bytes = sum(map(_estimate_input_bytes, dfs))
    if n_bytes >= _UNKNOWN_SIZE:
        return int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(ceil(n_bytes / BYTES_PER_TASK), MAX_TASKS)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaves, since Spark sizes a join as the product of its sides."""
    if rows.isStreaming:
        return _UNKNOWN_SIZE
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
