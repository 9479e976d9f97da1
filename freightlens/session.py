"""Where jobs that write put their output when the caller names no folder.

Output goes under the session's checkpoint directory
(``spark.checkpoint.dir``), the shared folder a cluster names for durable
job state, in a fresh sub-folder per call.  Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        configured = tempfile.mkdtemp(prefix="freightlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Session setting: how many independent Spark jobs a multi-table job submits at once.
PARALLEL_JOBS_CONF = "freightlens.parallelJobs"


def parallel(spark: SparkSession, tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions from a few driver threads; results in task order.

    Each task is small next to the cluster (one table or one report), so
    submitting several at once keeps executors busy while one job waits on a
    small stage.  The scheduler interleaves their tasks; failures propagate.
    """
    workers = int(spark.conf.get(PARALLEL_JOBS_CONF, "4"))
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
