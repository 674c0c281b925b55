"""Session helpers: where a job may write, and how it cuts lineage.

Jobs never change session settings.  Output folders live under a *work root*, taken from the
``tidewater.root`` setting, else from the cluster's shared ``spark.checkpoint.dir``.  Only when
neither is set in a local session does :func:`work_root` create a private folder itself; on a cluster
it fails and names the setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_CONF = "tidewater.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs place their tables, exports, schemas and stream checkpoints."""
    root = _conf(spark, ROOT_CONF)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tidewater"


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and return a plan that starts there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_parquet_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path`` with its partition columns, or None when the folder is
    missing or holds no data files yet (an empty write leaves only a marker file)."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Unable to infer schema" in str(exc):
            return None
        raise


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the work root and read it back: a
    lineage cut that survives executor loss and keeps the data columnar."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
