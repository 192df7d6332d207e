"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; words are the runs of other characters.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = "[^\\x20\\x09-\\x0D]+"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _ASCII_UPPER, _ASCII_UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_key(text: Column) -> Column:
    """64-bit hash of a text that, with the document's id, tells one row from another."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors share.

    On a cluster it is named by ``spark.checkpoint.dir``. A local session
    without one gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="rillet-"))
    return context.getCheckpointDir()


def cut(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and go on from there, with no lineage before it."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def quoted(name: str) -> str:
    """A column name as a reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def packed(docs: DataFrame, **helpers: Column) -> DataFrame:
    """The documents' columns as one struct ``row`` beside helper columns, whose names can then clash with none of theirs."""
    return docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), *[c.alias(name) for name, c in helpers.items()])


def unpacked(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns packed into ``row`` again; with ``text`` as their new text, where one is given."""
    if text is None:
        return rows.select("row.*")
    fields = rows.schema["row"].dataType
    changed = rows.select("row", text.alias("text"))
    values = {"text": F.col("text")}
    if "n_chars" in fields.names:
        values["n_chars"] = F.length("text").cast(fields["n_chars"].dataType)
    return changed.select([values.get(c, F.col("row")[c]).alias(c) for c in fields.names])


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the documents' text, and their character count where they carry one."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select([F.col(quoted(c)) for c in docs.columns])
