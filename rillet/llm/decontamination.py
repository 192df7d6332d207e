"""Benchmark decontamination: find and cut out passages that training documents share with benchmark items.

Each task gathers documents into shards of bounded size and builds an FM-index
(``fm_index``) over a shard's words. Every window of ten consecutive words of
an item is searched in it; a shorter item is one window. Overlapping
occurrences merge into spans. The benchmark is written once to the shared
folder and each shard reads it in blocks, so neither side has to fit in memory
whole and no document leaves its task.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import shared_dir, with_text
from rillet.llm.files import open_storage
from rillet.llm.fm_index import FMIndex

WINDOW_WORDS = 10
#: A shard is indexed once it holds so many words; a longer document is a shard of its own.
SHARD_WORDS = 700_000
#: Benchmark items searched at a time.
BLOCK_ITEMS = 2_000
#: Words are runs of ASCII letters and digits and of any character beyond ASCII, in lower case.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWER = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
FOUND = "found struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LOWER).split()


def item_windows(items: list[tuple[str, str]]) -> dict[tuple[bytes, ...], set[str]]:
    """The different windows of the items, with the ids of the items that have each."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            windows[tuple(words[i : i + WINDOW_WORDS])].add(item_id)
    return windows


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges from the first to the last word of each run of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    words = [m.span() for m in _WORD.finditer(text)]
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def search_shard(texts: list[str | None], documents: list[np.ndarray], numbers: dict[bytes, int], blocks: Iterator[list[tuple[str, str]]]) -> list[dict]:
    """What each document of a shard shares with the items. ``numbers`` are those of the words in ``documents``."""
    found = [{"n_words": len(d), "n_hit": 0, "items": [], "spans": []} for d in documents]
    if not numbers:
        return found
    index = FMIndex(documents)
    edges, items = np.zeros(index.size + 1, np.int64), defaultdict(set)
    for block in blocks:
        windows = item_windows(block)
        names = list(windows)
        phrases = np.full((len(names), WINDOW_WORDS), -1, np.int64)
        for row, words in enumerate(names):
            phrases[row, WINDOW_WORDS - len(words) :] = [numbers.get(w, -2) for w in words]
        low, high = index.search(phrases)
        counts = high - low
        which = np.repeat(np.arange(len(names)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        places = index.locate(rows)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + (phrases[which] != -1).sum(axis=1), -1)
        for doc, window in set(zip(np.searchsorted(index.ends, places, "right").tolist(), which.tolist(), strict=True)):
            items[doc] |= windows[names[window]]
    hit = np.cumsum(edges) > 0
    for doc, ids in items.items():
        own = hit[index.ends[doc] - len(documents[doc]) - 1 : index.ends[doc] - 1]
        found[doc] |= {"n_hit": int(own.sum()), "items": sorted(ids), "spans": _spans(texts[doc], own.astype(np.int8))}
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with a column ``found``: words, words hit, ids of the items found, and character spans.

    ``docs`` needs a text column and keeps all of its columns but one named ``found``; ``benchmark`` has item_id and text.
    Null and empty texts have no words and match nothing. Items without an id are searched under the id ``null``.
    """
    folder = f"{shared_dir(docs.sparkSession)}/benchmark-{uuid.uuid4().hex}"
    benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").write.parquet(folder)
    kept = docs.drop("found")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), FOUND])

    def blocks() -> Iterator[list[tuple[str, str]]]:
        from pyarrow import dataset

        storage, path = open_storage(folder)
        for batch in dataset.dataset(path, filesystem=storage, format="parquet").to_batches(batch_size=BLOCK_ITEMS):
            yield list(zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, documents, size = [], [], [], 0
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                              ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
            found = pa.array(search_shard(texts, documents, dict(numbers), blocks()), kind)
            return pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, "found"])

        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                words = split_words(texts[-1])
                documents.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    held.append(batch.slice(start, i + 1 - start))
                    yield flush()
                    held, texts, documents, size, start = [], [], [], 0, i + 1
                    numbers.clear()
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if held:
            yield flush()

    return kept.mapInArrow(searched, schema)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the spans; what stood around a span is joined as it was."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    rest = F.transform(starts, lambda start, i: F.substring(text, start + 1, F.get(ends, i) - start))
    return F.when(F.size(spans) > 0, F.array_join(rest, "")).otherwise(text)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with every passage shared with the benchmark cut out of the text; no row goes."""
    # Other columns wait under plain names, which neither clash with the search result nor hold dots.
    plain = [c if c in ("text", "n_chars") else f"c{i}" for i, c in enumerate(docs.columns)]
    searched = find_passages(docs.toDF(*plain), benchmark)
    return with_text(searched, without_spans(F.col("text"), F.col("found.spans"))).drop("found").toDF(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stands in benchmark items, and in which."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )
