"""Session helpers: a configured local session and the shared checkpoint folder.

Jobs cut lineage with reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
(tests, a laptop) gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")
#: Independent jobs that run at once; most are too small to fill a cluster.
JOBS_AT_ONCE = 8


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerflow") -> SparkSession:
    """A local session tuned like the library expects: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up once.

    Taken from the running context or ``spark.checkpoint.dir``; a local
    session with neither gets a new private folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and continue from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name beside the checkpoints for a job's own output."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex}")


def side_by_side(spark: SparkSession, jobs: Mapping[str, Callable[[], T]]) -> Iterator[tuple[str, T]]:
    """Run independent jobs at once, and yield the name and result of each as it ends.

    After a failure no further job starts; those that run still end and count,
    then the first failure is raised.
    """
    checkpoint_dir(spark)
    in_session = inheritable_thread_target(spark)
    failure = None
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        names = {pool.submit(in_session(job)): name for name, job in jobs.items()}
        for job in as_completed(names):
            if job.cancelled():
                continue
            if job.exception() is None:
                yield names[job], job.result()
            elif failure is None:
                failure = job.exception()
                pool.shutdown(wait=False, cancel_futures=True)
    if failure is not None:
        raise failure
