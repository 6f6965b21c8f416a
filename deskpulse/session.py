"""Spark session and shared work folders."""

from __future__ import annotations

import atexit
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned like the cluster one: AQE on, UI off, zone-free times.

    On a cluster, build the session with the cluster's settings instead; every
    job in this package only needs AQE and ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("deskpulse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
    )
    return builder.getOrCreate()


#: Applications whose executors have this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, which jobs with Python tasks need there; once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="deskpulse-package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*")):
            if file.suffix in (".py", ".sql"):
                out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


#: Temporary checkpoint folders of local sessions, by application id.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a local
    session may leave it unset; it then gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if context.applicationId not in _local_roots:
        _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="deskpulse-checkpoints-")
    return _local_roots[context.applicationId]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/deskpulse/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(x.getPath().getName() for x in files.listStatus(target)) if files.exists(target) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step that other sessions see either whole or not at all."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(target, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, through the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


#: Intermediate folders that still back results of this process.
_made: list[tuple[SparkSession, str]] = []


@atexit.register
def _remove_intermediates() -> None:
    """Results read their intermediate data lazily, so it goes when the process ends."""
    for spark, path in _made:
        if spark.sparkContext._jsc is not None:
            remove_folder(spark, path)
    _made.clear()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    only once and keeps it columnar, so later passes read just the columns
    they need. The folder lives in the shared checkpoint storage, so losing an
    executor loses nothing. It is removed when the process ends.
    """
    path = new_work_dir(df.sparkSession, purpose)
    _made.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
