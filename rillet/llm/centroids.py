"""Centroid clustering of embeddings by Lloyd's rounds, with the dimensions dealt over tasks.

The vectors are stored as blocks: some thousand vectors by some of their
dimensions. In every round

1. a task that holds a block computes the exact partial distances of its
   vectors to the centroids, of which it needs only the slice of its dimensions;
2. the partial distances of a vector group are added up over the blocks, and
   the smallest total assigns each vector to a centroid;
3. the blocks sum up their columns per assigned centroid, which gives the new
   slice of their dimensions.

Components are whole numbers, so sums don't depend on their order and the result
is the same at every size and partitioning. The driver holds only the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
#: Dimensions in a block.
BLOCK_DIMENSIONS = 32
#: Vectors in a group, and so in each of its blocks.
GROUP_VECTORS = 4_096
#: Components from here on, in size, could give distances beyond 64 bits.
LARGEST = 2**27
COLUMNS = {"cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)``: usable vectors with their components times ``scale`` as whole numbers, rounded down."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return embeddings.where(usable).select("vec_id", vector.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, one row each; of repeated ids the smaller vector goes first."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(clusters).collect()
    return np.array([row.vector for row in chosen], np.int64)


def blocks_of(vectors: DataFrame, dimensions: int, width: int, size: int = GROUP_VECTORS) -> DataFrame:
    """``(part, block, vec_ids, columns)``: the vectors in groups ``part``, and each group in blocks of ``width`` dimensions.

    ``columns`` holds a block row by row; only a group's first block carries the ids.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions).astype(np.int32)
            for start in range(0, len(matrix), size):
                rows, ids = matrix[start : start + size], batch["vec_id"][start : start + size]
                blocks = [rows[:, i : i + width].ravel() for i in range(0, dimensions, width)]
                owners = pa.array([ids.to_pylist()] + [None] * (len(blocks) - 1), pa.list_(ids.type))
                columns = [pa.array([part] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), owners, pa.array(blocks, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "vec_ids", "columns"])
                part += 1

    return cut(vectors.mapInArrow(dealt, f"part bigint, block int, vec_ids array<{kind}>, columns array<int>"))


def assigned(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """``(part, nearest, distances)``: each vector's nearest centroid, the smallest number of equally near ones, and squared distance."""
    slices = [centroids[:, i : i + width] for i in range(0, centroids.shape[1], width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, columns in zip(batch["part"], batch["block"], batch["columns"], strict=True):
                centres = slices[block.as_py()]
                values = columns.values.to_numpy().astype(np.int64).reshape(-1, centres.shape[1])
                distances = np.stack([((values - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([distances.ravel()])], ["part", "distances"])

    def nearest(table: pa.Table) -> pa.Table:
        total = sum(d.values.to_numpy() for d in table["distances"]).reshape(-1, len(centroids))
        return pa.table({"part": table["part"][:1], "nearest": pa.array([total.argmin(axis=1).astype(np.int32)]), "distances": pa.array([total.min(axis=1)])})

    partials = blocks.select("part", "block", "columns").mapInArrow(partial, "part bigint, distances array<bigint>")
    return partials.groupBy("part").applyInArrow(nearest, "part bigint, nearest array<int>, distances array<bigint>")


def moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; those without vectors stay where they are."""
    clusters, dimensions = centroids.shape
    names = ["dimension", "cluster", "total", "vectors"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((dimensions, clusters), np.int64), np.zeros((dimensions, clusters), np.int64)
        for batch in batches:
            for block, columns, near in zip(batch["block"], batch["columns"], batch["nearest"], strict=True):
                near = near.values.to_numpy()
                values = columns.values.to_numpy().reshape(len(near), -1)
                first = block.as_py() * width
                for offset, column in enumerate(values.T):
                    np.add.at(totals[first + offset], near, column)
                counts[first : first + values.shape[1]] += np.bincount(near, minlength=clusters)
        places = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*places, totals[places], counts[places])], names)

    held = blocks.select("part", "block", "columns").join(nearest.select("part", "nearest"), "part").select("block", "columns", "nearest")
    sums = held.mapInArrow(summed, ", ".join(f"{n} bigint" for n in names)).groupBy("dimension", "cluster").agg(F.sum("total"), F.sum("vectors"))
    after = centroids.copy()
    for dimension, cluster, total, vectors in sums.collect():
        after[cluster, dimension] = total // vectors
    return after


def clustered(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
    scale: int = SCALE, seed: int = SEED, width: int = BLOCK_DIMENSIONS,
) -> DataFrame:
    """Every usable vector with its cluster after ``rounds`` rounds.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``; distances are squared, and inertia is their sum over the
    cluster or over all vectors (null beyond 64 bits). ``embeddings`` needs
    vec_id and embedding; other columns are ignored. Vectors are left out if
    they are null, have another number of components, or hold one that is null,
    not finite or, times ``scale``, 2**27 or more in size. Repeated rows are
    vectors of their own. With fewer vectors than clusters there is a cluster
    for each, and an empty table gives an empty result.
    """
    vectors = whole_vectors(embeddings, dimensions, scale)
    centroids = first_centroids(vectors, clusters, seed)
    spark = embeddings.sparkSession
    if not len(centroids):
        return vectors.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()])
    blocks = blocks_of(vectors, dimensions, width)
    for _ in range(rounds):
        centroids = moved(blocks, assigned(blocks, centroids, width), centroids, width)
    pairs = F.inline(F.arrays_zip("vec_ids", "nearest", "distances"))
    members = blocks.where("block = 0").select("part", "vec_ids").join(assigned(blocks, centroids, width), "part").select(pairs)
    result = cut(members.toDF("vec_id", "cluster", "distance"))
    inertia = dict(result.groupBy("cluster").agg(F.try_sum("distance")).collect())
    overall = result.agg(F.try_sum("distance")).first()[0]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, inertia[c], overall, digests[c]) for c in sorted(inertia)]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return result.join(F.broadcast(table), "cluster").select("vec_id", *COLUMNS)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding."""
    return clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
