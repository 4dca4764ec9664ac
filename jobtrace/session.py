"""Session helpers: the shared working folder and a session for local runs.

Jobs that write tables (the job table, reports, stream state) put them under
one working folder. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only
a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
# Folder chosen for a local session that has no checkpoint folder configured.
LOCAL_DIR_CONF = "jobtrace.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is present it is used as is, and ``DataFrame.checkpoint``
    is pointed at it. A local-mode session without it gets a fresh folder of
    its own; a cluster session without it is an error, because a folder local
    to one machine cannot hold checkpoints that executors elsewhere must read.
    """
    sc = spark.sparkContext
    conf = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(LOCAL_DIR_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{WORK_DIR_CONF} is not set; a cluster run needs a shared folder for checkpoints and tables"
            )
        conf = tempfile.mkdtemp(prefix="jobtrace-")
        spark.conf.set(LOCAL_DIR_CONF, conf)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf)
    return conf


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts])


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small test data: few shuffle partitions, adaptive
    execution on, UI off, wall-clock times in UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("jobtrace")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


# Collects the stage folders written in the innermost open scope of a thread.
_STAGES: ContextVar[list[str] | None] = ContextVar("stages", default=None)


@contextmanager
def stage_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Removes, on exit, the stage folders that :func:`materialize` wrote inside
    the block; use it around work whose results are written elsewhere."""
    paths: list[str] = []
    outer = _STAGES.set(paths)
    try:
        yield paths
    finally:
        _STAGES.reset(outer)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared working folder and returns
    the written table: later reads are columnar and pruned, and the lineage
    stops here, so a lost executor never recomputes the steps before it."""
    spark = df.sparkSession
    path = work_dir(spark, "jobtrace", "stages", uuid.uuid4().hex)
    df.write.parquet(path)
    if (stages := _STAGES.get()) is not None:
        stages.append(path)
    return spark.read.parquet(path)
