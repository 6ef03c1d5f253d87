"""Session helpers: sensible defaults and a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "dockpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for.

    Nothing in the library depends on the session time zone: minute and second
    buckets are computed from epoch microseconds and labels are rendered in UTC.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a fresh local folder is created and registered; on a cluster
    an unset value is an error, because a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="dockpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    store, target = _located(spark, path)
    return store.exists(target)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none when there is no such folder."""
    store, target = _located(spark, path)
    return sorted(entry.getPath().getName() for entry in store.listStatus(target)) if store.exists(target) else []


def add_folder(rows: DataFrame, path: str, name: str) -> None:
    """Write ``rows`` as the Parquet folder ``name`` in ``path``, which appears there only when it is complete.

    It is written under a name that readers skip and then renamed, so a run that stops
    halfway leaves nothing that counts, and nothing is ever overwritten.
    """
    spark = rows.sparkSession
    unfinished = f"{path}/_unfinished-{uuid.uuid4().hex}"
    rows.write.parquet(unfinished)
    store, source = _located(spark, unfinished)
    _, target = _located(spark, f"{path}/{name}")
    if store.exists(target) or not store.rename(source, target):
        raise FileExistsError(f"{path}/{name}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    The archive is written to a folder of the submitting process; Spark hands it
    to the executors itself.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="dockpulse-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)
