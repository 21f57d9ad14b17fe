"""Where jobs put intermediate and output folders, and size-checked broadcasts.

Jobs that write and then read back need a folder every executor can see. We use
the session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
points at shared storage. Only a local-mode session without that setting gets a
fresh temporary folder, because there every task runs on this machine anyway.
All folders of one run lie in one folder of its own, which is removed when the
driver process ends.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_RUN = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    The folder itself is not created; writers create it. Each call gives a new
    path, so concurrent runs never share output. It lasts as long as the driver
    process; results to keep belong in a folder of the caller's.
    """
    own = f"{checkpoint_root(spark).rstrip('/')}/tidewater-{_RUN}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{own}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    Jobs that read a result several times (validation, iterative training)
    compute it once; the copy also survives the loss of the executors that
    computed it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the saved copy.

    Used between iterations of iterative jobs so plans and lineage stay short and
    a lost executor does not force recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the join falls back to a shuffle
    join planned by Spark. The count is one cheap job over a small table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ship_with_udfs(module_name: str) -> None:
    """Send ``module_name``'s code with the Python UDFs defined in it.

    The module is pickled by value, so executors run its UDFs even where the
    package is not installed on their Python path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
