"""Near-duplicate embeddings by cosine, searched with quantised vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.links import components, in_tiles, roots
from parcelkit.llm.tables import checkpointed, stored

MIN_COSINE = 0.93
#: Rows of one side that are multiplied with all of a block at once.
STRIP_ROWS = 512
#: More than the rounding errors of a sum of products of unit vectors in double precision.
ROUNDING = 1e-9


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of length one as whole numbers from -127 to 127, the scale of each vector, and the
    length of what rounding has taken from it."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def close_pairs(vectors: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a < b) of rows whose cosine is `min_cosine` or more.

    Products of quantised vectors differ from the cosine by no more than the rounding losses of
    both sides: |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|. Only pairs that may reach the threshold
    are computed in double precision.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    whole, scale, loss = quantise(vectors / lengths[:, None])
    # Products of whole numbers are exact in this type, and fast.
    exact = np.float32 if 127 * 127 * vectors.shape[1] < 1 << 24 else np.float64
    whole = whole.astype(exact)
    left, right = [], []
    for start in range(0, len(vectors), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        product = (whole[strip] @ whole[start:].T) * scale[strip, None] * scale[start:]
        margin = loss[strip, None] + (1 + loss[strip, None]) * loss[start:] + ROUNDING
        a, b = np.nonzero(product + margin >= min_cosine)
        keep = a < b
        left.append(a[keep] + start)
        right.append(b[keep] + start)
    a, b = np.concatenate(left), np.concatenate(right)
    near = np.zeros(len(a), bool)
    for start in range(0, len(a), 1 << 16):
        part = slice(start, start + (1 << 16))
        near[part] = np.einsum("ij,ij->i", vectors[a[part]], vectors[b[part]]) / (lengths[a[part]] * lengths[b[part]]) >= min_cosine
    return a[near], b[near]


def similar_vectors(
    rows: DataFrame, min_cosine: float = MIN_COSINE, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label"
) -> DataFrame:
    """Link vectors of the same group (equal and not null) with a cosine of `min_cosine` or more.

    Returns one row per input row: the id, `n_links` (other rows linked directly) and `component_id`
    (lowest id reachable, itself included). Vectors that are null, empty or zero or have a null or
    non-finite component link with nothing, nor do rows with a null id; vectors of different lengths never link. Copies of a
    vector are compared once, weighted by their number. A large group is compared tile by tile.
    """
    vector = F.col(vector_column).cast("array<double>")
    given = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.col(group_column).alias("group"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.where(F.col("id").isNotNull() & F.col("group").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    keys = ["group", "vector"]
    distinct = stored(usable.groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sized = distinct.withColumn("size", F.size("vector"))
    blocks = in_tiles(sized, ["group", "size"], "id")

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        tiles = table["tile"][0].as_py(), table["other_tile"][0].as_py()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        a, b = close_pairs(vectors, min_cosine)
        lowest = roots(len(ids), a, b)
        if tiles[0] != tiles[1]:  # pairs of the same tile are counted where it meets itself
            own = table["own_tile"].to_numpy()
            apart = own[a] != own[b]
            a, b = a[apart], b[apart]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        return pa.table({"id": ids, "links": links.astype(np.int64), "other": ids[lowest]})

    compared = blocks.groupBy("group", "size", "tile", "other_tile").applyInArrow(compare, "id long, links long, other long")
    found = checkpointed(compared)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "other"))
    known = distinct.join(counts, "id").join(groups, "id", "left")
    known = stored(known.select(*keys, (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    every = given.join(known, [*(given[key] == known[key] for key in keys), given["id"].isNotNull()], "left")
    return every.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings repeat an earlier one of the same label, and which to keep."""
    found = similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
