"""Where jobs keep their work tables and stream checkpoints.

Everything a job writes for itself (stream checkpoints, materialised
intermediates, result tables of the named queries) goes below the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session with no such setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder
    (one machine, so local is shared).  On a cluster the setting is required.
    """
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        root = configured.rstrip("/")
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="petrolake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


#: The folder of this run below each shared folder.
_run_folders: dict[str, str] = {}


def _run_folder(spark: SparkSession) -> str:
    root = shared_dir(spark)
    if root not in _run_folders:
        run = f"{root}/petrolake/{uuid.uuid4().hex[:12]}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)
        _run_folders[root] = run
    return _run_folders[root]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder.

    Work folders last as long as the application; when its JVM ends in good
    order, it deletes them.  Results to be kept are written elsewhere.
    """
    return f"{_run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
