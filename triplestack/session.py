"""Session-level helpers: the shared work folder and file-system checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  There is no fallback: on a cluster a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`shared_dir` (not created)."""
    return f"{shared_dir(spark)}/triplestack/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-compatible file system)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within its file system; the target must not exist."""
    fs, hpath = _fs(spark, source)
    if not fs.rename(hpath, _fs(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Date a file: the time of its last change, in milliseconds since 1970."""
    fs, hpath = _fs(spark, path)
    fs.setTimes(hpath, millis, -1)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under :func:`shared_dir` and read it back.

    Cuts the lineage: whatever reads the result starts from files that every
    machine sees, so the loss of an executor never repeats the steps before.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
