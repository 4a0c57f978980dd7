"""Writers: versioned Parquet tables, CSV copies, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "CURRENT"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    It is the same in every session. Without the setting, a folder in the warehouse,
    which a cluster shares as well, takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Where a job keeps what it derives from the tables in ``base_dir``; each input has its own place."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "lodestar", tag, *parts])


def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the version last published at ``path``."""
    if not path_exists(spark, f"{path}/{POINTER}"):
        return None
    return f"{path}/{spark.read.text(f'{path}/{POINTER}').first()[0]}"


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version``, a folder's name below ``path``, the current one in one atomic step."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, pointer = _hadoop_fs(spark, f"{path}/{POINTER}")
    draft = hadoop.Path(f"{path}/{POINTER}-{version}")
    out = fs.create(draft)
    out.write(bytearray(version.encode()))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), fs.makeQualified(pointer), options)


def write_version(tables: dict[str, DataFrame], path: str) -> tuple[str, dict[str, DataFrame]]:
    """Write tables side by side into a new version folder, without publishing it.

    Returns the version's name and the written tables. Earlier versions stay, so
    DataFrames that read them go on working.
    """
    version = uuid.uuid4().hex
    written = {}
    for name, df in tables.items():
        df.write.parquet(f"{path}/{version}/{name}")
        written[name] = df.sparkSession.read.parquet(f"{path}/{version}/{name}")
    return version, written


def write_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write tables as the new current version at ``path``: readers see all of them change at once."""
    version, written = write_version(tables, path)
    publish(next(iter(tables.values())).sparkSession, path, version)
    return written


def write_csv(df: DataFrame, path: str, null_token: str = "NULL") -> str:
    """Write ``df`` as headered CSV files in the new folder ``path``, NULL as ``null_token``.

    Quotes within text are doubled, and blanks around it are kept.
    """
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(header=True, nullValue=null_token, emptyValue="", escape='"', **blanks).csv(path)
    return path
