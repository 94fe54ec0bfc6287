"""Tables that are replaced whole without ever being missing.

A table's folder holds one folder per version. Writing adds a version;
readers take the newest one that was committed (it has ``_SUCCESS``). So a
load that fails leaves the table as it was, a rerun leaves one complete
newest version, and a job may read the table that it replaces. Old versions
stay until the owner of the folder removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version-"


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers under ``path`` and whether each is complete."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(PREFIX)]
    return {
        int(p.getName()[len(PREFIX) :]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found
    }


def current_path(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the table at ``path``."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete version of a table under {path}")
    return f"{path}/{PREFIX}{max(complete):06d}"


def replace_table(df: DataFrame, path: str, source: str = "parquet", **options: str) -> str:
    """Writes ``df`` as the new version of the table at ``path``; returns the version's folder."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    target = f"{path}/{PREFIX}{number:06d}"
    df.write.format(source).options(**options).save(target)
    return target


def replace_tables(tables: dict[str, DataFrame], path: str) -> str:
    """Writes several tables as one new version under ``path``, each in the
    version's subfolder of its name; returns the version's folder.

    The version counts once all of them are written, so readers never see new
    tables next to old ones.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"{path}/{PREFIX}{max(_versions(spark, path), default=0) + 1:06d}"
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}")
    done = spark._jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()
    return version


def read_current(spark: SparkSession, path: str, source: str = "parquet") -> DataFrame:
    """The newest complete version of the table at ``path``."""
    return spark.read.format(source).load(current_path(spark, path))
