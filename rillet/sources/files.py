"""Text and table readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row (``value``) per line of the files at a path or glob; no header skipping.

    Lines end at a line feed alone; a carriage return stays in its line. With ``with_file`` the source file path is added as ``file_name``.
    """
    df = spark.read.text(path, lineSep="\n")
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A whole table by catalog name, or a Parquet directory / file by path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.read.table(name_or_path)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row as sharded text files in a new folder ``path``.

    By default an existing folder is an error rather than replaced; pass
    ``mode="overwrite"`` to replace it.
    """
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)
