"""Near-duplicate documents by SimHash fingerprints, linked through shared positional bytes.

Two 64-bit fingerprints that differ in at most three bits agree in at least
five of their eight bytes. An inverted index over (position, byte) finds such
pairs. Single bytes are too common to look up one at a time, so postings are
made of four positional bytes each: of the 14 quadruples of byte positions
whose numbers cancel out under exclusive or, every set of three positions
misses at least one whole quadruple, so a pair within three bits always shares
a posting. Candidate pairs then pass a count of their shared bytes and an exact
bit distance.

A posting list that is too long for comparing all of its pairs is split again,
by nibbles and then by bit pairs of the bits not yet fixed. At the last level
at most 256 different fingerprints can share a list, so the work per
fingerprint is bounded while no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, packed, text_key
from rillet.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in a posting list beyond which it is split by further bits.
LONG_LIST = 256
#: Shingles whose bits are unpacked at a time.
CHUNK = 50_000
#: Quadruples of 0..7 of which every triple misses at least one.
QUADRUPLES = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = iter([b" ".join(found)])
    else:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False))
    total, ones = 0, np.zeros(64, dtype=np.int64)
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    while len(chunk := np.fromiter((h for _, h in zip(range(CHUNK), hashes)), dtype="<u8")):
        bits = np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(chunk)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every document; the fingerprint is a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((fingerprint(t.as_py(), words) for t in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), values], ["doc_id", "text_key", "fingerprint"])

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, text_key bigint, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(mask: int, width: int) -> list[int]:
    """Masks that fix, beside the bits of ``mask``, four of the eight ``width``-bit pieces left free."""
    free = [i for i in range(0, 64, width) if not mask >> i & 1]
    return [mask | sum(((1 << width) - 1) << free[k] for k in q) for q in QUADRUPLES]


def _long_lists_split(spark: SparkSession, members: DataFrame, masks: list[int], width: int) -> DataFrame:
    """Postings of the fingerprints in too long lists, by the finer masks below their list's mask."""
    table = spark.createDataFrame([(_signed(m), [_signed(x) for x in _finer(m, width)]) for m in masks], "mask bigint, finer array<bigint>")
    return (
        members.join(F.broadcast(table), "mask")
        .select(F.explode("finer").alias("mask"), "fingerprint").distinct()
        .select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("bytes"), "fingerprint")
    )


def _listed(postings: DataFrame) -> DataFrame:
    """The postings whose list holds two fingerprints or more, with its length."""
    lengths = postings.groupBy("mask", "bytes").agg(F.count("*").alias("length")).where("length > 1")
    return cut(postings.join(lengths, ["mask", "bytes"]))


def similar_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the different fingerprints within ``max_bits`` bits of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("fingerprints can be linked at 0 to 3 differing bits")
    spark = distinct.sparkSession
    masks = _finer(0, 8)
    postings = distinct.select(
        F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"), "fingerprint"
    ).select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("bytes"), "fingerprint")
    found = None
    for width in (4, 2, None):
        members = _listed(postings)
        short = members.where(F.col("length") <= LONG_LIST)
        a = short.select("mask", "bytes", F.col("fingerprint").alias("a"))
        b = short.select("mask", "bytes", F.col("fingerprint").alias("b"))
        differing = F.col("a").bitwiseXOR(F.col("b"))
        shared_bytes = sum((differing.bitwiseAND(_signed(0xFF << 8 * i)) == 0).cast("int") for i in range(8))
        pairs = (
            a.join(b, ["mask", "bytes"])
            .where((F.col("a") < F.col("b")) & (shared_bytes >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
            .select("a", "b")
        )
        found = pairs if found is None else found.unionByName(pairs)
        longer = members.where(F.col("length") > LONG_LIST)
        if width is None or longer.isEmpty():
            return found.distinct()
        postings = _long_lists_split(spark, longer, masks, width)
        masks = sorted({x for m in masks for x in _finer(m, width)})


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document with its fingerprint and its group of near-duplicates.

    Returns ``doc_id, text_key, fingerprint, cluster, component_id``: clusters
    are connected components of fingerprints within ``max_bits`` bits, named by
    a fingerprint; ``component_id`` is the smallest doc_id among a cluster's
    documents (null if none has an id). Documents without words, null texts
    among them, have fingerprint 0 and are linked like any other. Repeated rows
    stay repeated; columns other than doc_id and text are ignored.
    """
    marked = cut(fingerprints(docs, words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    linked = connected_components(similar_pairs(distinct.select("fingerprint"), max_bits))
    clusters = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("cluster"), "smallest"
    )
    clusters = cut(clusters)
    named = clusters.groupBy("cluster").agg(F.min("smallest").alias("component_id"))
    return marked.join(clusters.drop("smallest").join(named, "cluster"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "cluster", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id.

    Documents with an id go before those without; of rows alike in id and text one stays.
    """
    grouped = near_duplicates(docs, words, max_bits)
    rows = grouped.groupBy("cluster", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    stay = rows.groupBy("cluster").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows")).alias("first")
    ).select("first.doc_id", "first.text_key", "first.rows").alias("s")
    rows = packed(docs, doc_id=F.col("doc_id"), text_key=text_key(F.col("text"))).alias("r")
    kept = rows.join(cut(stay).alias("s"), F.col("r.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("r.text_key") == F.col("s.text_key"))).select("row", "rows", "r.doc_id", "r.text_key")
    repeated = kept.where("rows > 1").dropDuplicates(["doc_id", "text_key"])
    return kept.where("rows = 1").unionByName(repeated).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
