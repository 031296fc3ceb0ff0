"""Session settings and shared storage locations.

The library never creates a session behind the caller's back;
``build_session`` is a convenience for command-line runs and tests.
Jobs that write intermediate tables or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage on a real cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution coalesces
# small shuffle partitions, turns joins whose measured side is small into
# broadcast joins and splits skewed join partitions (one hot shop can hold
# a tenth of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Rows that a task of ``tasks_for`` sorts or keeps in a table at once: some hundred MB.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Into how many tasks to deal ``rows``, so that more rows make more tasks and not larger ones."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, rather than falling back to a
    machine-local folder that executors on other hosts could not see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call spark.sparkContext.setCheckpointDir) before running jobs "
            "that keep state or intermediate tables"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder, for a job's own tables."""
    return "/".join([checkpoint_root(spark), "shoplens", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused by another run."""
    return work_path(spark, job, uuid.uuid4().hex)
