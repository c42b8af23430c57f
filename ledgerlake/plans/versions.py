"""Stored tables as versions, so that a write never touches what a reader holds.

Every write of a table goes to a new folder under the table's own.  Spark adds
a ``_SUCCESS`` file when the whole write is committed; the newest version with
that file is the table.  A write cut short leaves the old version in place,
and a result read from an older version stays readable.

Old versions are not removed here.  Let the storage's own retention rule
delete version folders once they are older than the longest running reader and
no newer version's note refers to them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    jpath, fs = hadoop_fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(jpath)) if fs.exists(jpath) else []


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file at or below a path, without a Spark job."""
    jpath, fs = hadoop_fs(spark, path)
    states = []
    for status in fs.listStatus(jpath) if fs.exists(jpath) else []:
        name = status.getPath().toString()
        if status.isDirectory():
            states += file_states(spark, name)
        else:
            states.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return sorted(states)


def new_version(table_path: str) -> str:
    """A new version folder that sorts after all earlier ones."""
    return f"{table_path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The newest complete version of a table, or None."""
    for name in reversed(folder_names(spark, table_path)):
        jpath, fs = hadoop_fs(spark, f"{table_path}/{name}/_SUCCESS")
        if fs.exists(jpath):
            return f"{table_path}/{name}"
    return None


def write_note(spark: SparkSession, version: str, note: dict) -> None:
    """Store facts about a version beside its folder; call it before the version is written."""
    jpath, fs = hadoop_fs(spark, f"{version}.json")
    out = fs.create(jpath, False)
    out.write(bytearray(json.dumps(note).encode("utf-8")))
    out.close()


def read_note(spark: SparkSession, version: str) -> dict:
    jpath, fs = hadoop_fs(spark, f"{version}.json")
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        return json.loads(reader.readLine())
    finally:
        reader.close()
