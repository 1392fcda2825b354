"""Session helpers: time zone pinning and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Run the session in UTC.

    Local wall-clock texts are parsed as UTC wall clocks and every zone
    conversion names its zone explicitly, so results only stay exact when
    the session itself adds no offset.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, stream state and intermediate tables go there, never to a
    machine-local folder.  A session without the setting (a test) must set
    it before calling this; otherwise a folder beside the session's
    warehouse is used and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        # Unset (a local session): keep work beside the session's warehouse.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_barometer_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
        except Exception:
            pass
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on any storage that Spark reads."""
    storage, target = _storage(spark, path)
    return storage.exists(target) and storage.getFileStatus(target).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark reads."""
    storage, target = _storage(spark, path)
    return storage.exists(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Callers pass only folders that they wrote themselves."""
    storage, target = _storage(spark, path)
    storage.delete(target, True)


def _storage(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target
