"""Reading the landed raw tables.

Every raw table is a Parquet dataset named after the table below one root
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as a stream of the files that land in it, each read once, however old it is."""
    # The pattern matches a table that is a single file as well as a folder of files.
    return (spark.readStream.schema(read_table(spark, root, name).schema).option("maxFileAge", "36500d")
            .parquet(f"{root.rstrip('/')}/{name}.parquet*"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    # Looked up by its full name at once: each part of a dotted name would search all jars, for every batch of a stream.
    jpath = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path`` whose write has finished."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent().toString()) for f in found or ())


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a table with the time each was last written: ``path`` and ``written``."""
    found = read_table(spark, root, name).select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    return found.toDF("path", "written")
