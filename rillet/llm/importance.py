"""Importance resampling: draw the documents that look most like a target collection.

Words, or runs of words, are hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and a
document's weight is the mean gain of its words. Noise from the Gumbel
distribution, fixed by the document's id, is added to the weight, so the highest
scores are a sample drawn in proportion to the weights, without replacement.

The lowest score that is drawn is found without sorting the corpus: a quantile
sketch gives a bracket around it, exact counts of the scores outside either
confirm the bracket or widen it, and only what lies inside is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, packed, text_key

BUCKETS = 10_000
#: Runs of 1 to this many consecutive words are features.
LONGEST_RUN = 1
PERCENT = 10
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
SEED = 2024
#: Relative rank error of the quantile sketch is one in this many.
ACCURACY = 10_000
#: Words are runs of ASCII letters and digits and of any character beyond ASCII, in lower case.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWER = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def features(text: bytes | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every feature of a text, and its number of words."""
    words = (text or b"").translate(_LOWER).split()
    found = list(map(crc32, words))
    for length in range(2, longest + 1):
        found += map(crc32, map(b" ".join, zip(*(words[k:] for k in range(length)), strict=False)))
    return np.array(found, np.int64) % buckets, len(words)


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features per bucket over all texts. Each task sends one number per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                total += np.bincount(features(text.as_py(), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the corpus, smoothed by one."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """``doc_id, text_key, n_words, n_features, weight, score`` of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_key", "n_words", "n_features", "weight"]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                found, n_words = features(text.as_py(), longest, len(gain))
                rows.append((n_words, len(found), int(gain[found].sum()) // len(found) if len(found) else 0))
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *map(pa.array, numbers.T.copy())], names)

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    weights = rows.mapInArrow(weighed, f"doc_id {kind}, text_key bigint, n_words bigint, n_features bigint, weight bigint")
    return weights.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))


def _order() -> list[Column]:
    """Highest score first; of equal scores the smallest id, and documents without an id last."""
    return [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("text_key")]


def numbered(rows: DataFrame) -> DataFrame:
    """The rows with their place ``rank``, from 1, in sampling order; sorted in ranges, never in one task."""
    ranged = rows.repartitionByRange(*_order()).sortWithinPartitions(*_order())
    # An id holds the partition's number above 33 bits for the row's place in it.
    placed = cut(ranged.withColumn("place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect()
    before, offsets = 0, []
    for part, count in sizes:
        offsets.append((part, before))
        before += count
    table = placed.sparkSession.createDataFrame(offsets, "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(table), F.shiftright("place", 33) == F.col("part")).withColumn("rank", rank).drop("part", "before", "place")


def bracket(rows: DataFrame, drawn: int, total: int, accuracy: int = ACCURACY) -> tuple[int, int, int]:
    """``(low, high, above)``: scores between which the ``drawn``-th highest lies, and how many are above ``high``."""
    share = 1 - drawn / total
    margins = [2.0 / accuracy * 8**k for k in range(6)]
    ends = [min(1.0, max(0.0, share + side * m)) for m in margins for side in (-1, 1)]
    sketched = rows.agg(F.percentile_approx("score", ends, accuracy), F.min("score"), F.max("score")).first()
    pairs = [tuple(sketched[0][i : i + 2]) for i in range(0, len(ends), 2)] + [(sketched[1], sketched[2])]
    for low, high in pairs:
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + inside:
            return low, high, above
    raise AssertionError("the smallest and the largest score enclose every place")


def sample(
    docs: DataFrame, target: DataFrame, percent: float = PERCENT, min_words: int = MIN_WORDS,
    longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Every document with its weight and score, and its rank if it is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down. Returns ``doc_id, text_key, n_words, n_features,
    weight, score, rank``; the rank of the others is null. ``docs`` needs doc_id
    and text, ``target`` text; other columns are ignored. Null texts have no
    words and weight 0. Repeated rows are rows of their own. Documents without
    an id share their noise and come last among equal scores. Either table may
    be empty.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = cut(scored(docs, gain, longest, seed))
    eligible = rows.where(F.col("n_words") >= min_words)
    total = eligible.count()
    drawn = int(percent * total // 100)
    unranked = F.lit(None).cast("bigint")
    if not drawn:
        return rows.withColumn("rank", unranked)
    low, high, above = bracket(eligible, drawn, total)
    inside = numbered(eligible.where(F.col("score").between(low, high)))
    last = inside.where(F.col("rank") == drawn - above).select("score", "doc_id", "text_key").first()
    ahead = F.struct(-F.col("score"), F.col("doc_id").isNull(), "doc_id", "text_key")
    cutoff = F.struct(F.lit(-last.score).cast("bigint"), F.lit(last.doc_id is None), F.lit(last.doc_id).cast(rows.schema["doc_id"].dataType), F.lit(last.text_key).cast("bigint"))
    is_drawn = (F.col("n_words") >= min_words) & (ahead <= cutoff)
    # Rows alike in all of the order may share the last place.
    ranks = numbered(rows.where(is_drawn)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranks.unionByName(rows.where(~is_drawn).withColumn("rank", unranked))


def select_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all of their columns; ``options`` as for :func:`sample`. Of repeated rows all or none stay."""
    drawn = sample(docs, target, **options).where("rank IS NOT NULL").select("doc_id", "text_key").distinct().alias("d")
    rows = packed(docs, doc_id=F.col("doc_id"), text_key=text_key(F.col("text"))).alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("r.text_key") == F.col("d.text_key"))
    return rows.join(drawn, same, "left_semi").select("row.*")


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document of the corpus, drawn towards the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return sample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
