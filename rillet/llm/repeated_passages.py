"""Repeated passages: cut out what an earlier document already says word for word.

A passage is a window of 50 consecutive words. Windows are found level by
level, each level with windows twice as long as the one before:

* At a length below 50 every 50-word window is represented by one of the
  shorter windows inside it, the one with the smallest hash. Equal 50-word
  windows have the same representative, so a representative found in a single
  text rules out all windows it stands for. Neighbouring windows mostly share
  theirs, which leaves about one hash for every 13 words.
* Only windows whose representative is repeated are extended to twice the
  length. This goes on until no candidates survive or the length is 50, at
  which the survivors are compared by the hashes of their two halves.

Longer passages consist of such windows, so no level beyond 50 could change the
result. Exact copies of a text are recognised before the first level and take no
further part. What is shuffled is hashes, and the texts themselves twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import WORD, cut, packed, unpacked

WINDOW = 50
#: Length of the windows at the first level.
SHORTEST = 25

_WORDS = re.compile(WORD)
_FACTOR, _MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _over_runs(values: np.ndarray, length: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over every run of ``length`` neighbours, each run made of two shorter ones."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = combine(values[:-step], values[step:])
        size += step
    return values


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ left >> np.uint64(32)) * _FACTOR + right
    mixed = (mixed ^ mixed >> np.uint64(29)) * _MIXER
    return mixed ^ mixed >> np.uint64(32)


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def representatives(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each start of a ``window``, the smallest hash of the ``length``-word windows inside it."""
    return _over_runs(_over_runs(words, length, _joined), window - length + 1, np.minimum)


def _surviving(words: np.ndarray, length: int, window: int, repeated: np.ndarray | None) -> np.ndarray:
    """Which windows have a repeated representative of ``length`` words; without ``repeated`` all."""
    if repeated is None:
        return np.ones(max(0, len(words) - window + 1), bool)
    return np.isin(representatives(words, length, window), repeated)


def _shorter_windows(texts: DataFrame, length: int, before: int, window: int) -> DataFrame:
    """``(a, b, doc_id, hashes)``: the different representatives of each text's surviving windows."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for text, repeated in zip(batch["text"].cast(pa.binary()), batch["repeated"], strict=True):
                words = word_hashes(text.as_py())
                known = None if not repeated.is_valid else repeated.values.to_numpy().view(np.uint64)
                alive = _surviving(words, before, window, known)
                hashes.append(np.unique(representatives(words, length, window)[alive]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["doc_id"], pa.array(hashes, pa.list_(pa.int64()))], ["a", "b", "doc_id", "hashes"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("a", "b", "doc_id", "text", "repeated").mapInArrow(found, f"a bigint, b bigint, doc_id {kind}, hashes array<bigint>")


def _whole_windows(texts: DataFrame, before: int, window: int) -> DataFrame:
    """``(a, doc_id, start, left, right)``: each surviving window, known by the hashes of its halves."""
    half = (window + 1) // 2
    names = ["a", "doc_id", "start", "left", "right"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, repeated) in enumerate(zip(batch["text"].cast(pa.binary()), batch["repeated"], strict=True)):
                words = word_hashes(text.as_py())
                starts = np.flatnonzero(_surviving(words, before, window, repeated.values.to_numpy().view(np.uint64)))
                halves = _over_runs(words, half, _joined).view(np.int64)
                same = pa.array(np.full(len(starts), row))
                columns = [batch["a"].take(same), batch["doc_id"].take(same), starts.astype(np.int32), halves[starts], halves[starts + window - half]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("a", "b", "doc_id", "text", "repeated").mapInArrow(found, f"a bigint, doc_id {kind}, start int, left bigint, right bigint")


def _parity(key: str) -> Column:
    """A column to group by beside ``key``.

    The result is then shuffled again for a join by the key, so that Spark can split the
    rows of a frequent key over several tasks, which it can't beside an aggregate.
    """
    return (F.col(key) % 2).alias("odd")


def _first_holders(rows: DataFrame, *keys: str) -> DataFrame:
    """The smallest doc_id per key, for keys that a document with a larger doc_id, or with none, also has."""
    ids = rows.groupBy(*keys, _parity(keys[0])).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count_if(F.col("doc_id").isNull()).alias("unnamed"))
    return ids.where("first < last OR (first IS NOT NULL AND unnamed > 0)").select(*keys, "first")


def _repeated(found: DataFrame, owners: DataFrame) -> DataFrame:
    """``(a, b, owner, repeated)``: the hashes of each text that another text has too.

    These rows are the most that is shuffled, so they carry half of a text's key. Should
    two texts share it, each also gets the other's hashes, which can't add a passage.
    """
    rows = found.select("a", F.explode("hashes").alias("hash"))
    common = rows.groupBy("hash", _parity("hash")).count().where("count > 1").select("hash")
    return owners.join(rows.join(common, "hash").groupBy("a").agg(F.collect_list("hash").alias("repeated")), "a")


def _later_windows(texts: DataFrame, owners: DataFrame, window: int, shortest: int) -> DataFrame:
    """``(a, b, starts)``: where, in the first document with a text, windows start that an earlier document has."""
    first_of_each = lambda rows, known: rows.join(known, ["a", "b"]).where(F.col("doc_id").eqNullSafe(F.col("owner")))
    length = min(shortest, window)
    every = texts.withColumn("repeated", F.lit(None).cast("array<bigint>"))
    candidates = cut(_repeated(first_of_each(_shorter_windows(every, length, length, window), owners), owners))
    while 2 * length < window and not candidates.isEmpty():
        survivors = first_of_each(texts, candidates)
        candidates = cut(_repeated(_shorter_windows(survivors, 2 * length, length, window), owners))
        length *= 2
    whole = _whole_windows(first_of_each(texts, candidates), length, window)
    later = whole.join(_first_holders(whole, "left", "right"), ["left", "right"]).where("doc_id IS NULL OR first < doc_id")
    starts = later.groupBy("a", F.col("doc_id").alias("owner")).agg(F.collect_list("start").alias("starts"))
    joined = owners.alias("o").join(starts.alias("s"), (F.col("o.a") == F.col("s.a")) & F.col("o.owner").eqNullSafe(F.col("s.owner")), "left")
    return joined.select("o.a", "b", "o.owner", "starts")


def _without(text: str, starts: np.ndarray, window: int) -> tuple[str, int, int]:
    """A text without the words of the windows at ``starts``, its number of words, and how many were removed."""
    places = np.array([m.span() for m in _WORDS.finditer(text)])
    edges = np.bincount(starts, minlength=len(places) + 1) - np.bincount(starts + window, minlength=len(places) + 1)
    kept = np.cumsum(edges)[:-1] == 0
    turns = np.flatnonzero(np.diff(kept, prepend=False, append=False)).reshape(-1, 2)
    # White space goes with the word behind it, so a line that is kept still starts on a line of its own.
    pieces = [text[places[a - 1, 1] if a else 0 : places[b - 1, 1]] for a, b in turns.tolist()]
    rest = "".join(pieces)
    return rest if len(kept) and kept[0] else rest.lstrip(" \t\n\x0b\f\r"), len(kept), int(len(kept) - kept.sum())


def cut_repeats(docs: DataFrame, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """``(row, rest)`` per document: its row as given, and ``text, n_words, n_removed`` after the cut."""

    @F.pandas_udf("text string, n_words long, n_removed long")
    def rest(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        cuts = []
        for text, found, is_copy in zip(texts, starts, copies, strict=True):
            if found is not None and not is_copy:
                cuts.append(_without(text, np.asarray(found, np.int64), window))
                continue
            n_words = len((text or "").encode().split())
            cuts.append(("", n_words, n_words) if is_copy and n_words >= window else (text, n_words, 0))
        return pd.DataFrame(cuts, columns=["text", "n_words", "n_removed"])

    text = F.coalesce(F.col("text"), F.lit(""))
    keys = {"a": F.xxhash64(text), "b": F.xxhash64(F.lit(1), text)}
    texts = docs.select("doc_id", "text", *[key.alias(name) for name, key in keys.items()])
    owners = cut(texts.groupBy("a", "b").agg(F.min("doc_id").alias("owner")))
    known = _later_windows(texts, owners, window, shortest)
    doc_id = F.col("row.doc_id")
    is_copy = F.col("owner").isNotNull() & (doc_id.isNull() | (doc_id > F.col("owner")))
    return packed(docs, **keys).join(known, ["a", "b"]).select("row", rest("row.text", "starts", F.coalesce(is_copy, F.lit(False))).alias("rest"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """The documents without the passages that a document with a smaller doc_id has too.

    Every word inside such a window of ``window`` words goes; all windows are
    judged on the texts as given. ``docs`` needs doc_id and text and keeps all
    of its columns and rows; a text that is removed whole is left empty.
    Documents without an id come after all others, and rows with the same id
    (or without one) never remove each other's words. Null texts stay null,
    texts shorter than a window stay as they are, and an empty table stays empty.
    """
    return unpacked(cut_repeats(docs, window, shortest), F.col("rest.text"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the words left, for every document of the corpus."""
    left = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("rest.text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return left.select("row.doc_id", "rest.n_words", "rest.n_removed", F.sha2(words, 256).alias("kept_sha256"))
