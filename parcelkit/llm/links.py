"""Linked items: comparing large groups in tiles, and connected components of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.tables import checkpointed, stored

#: Rows of a group that one tile holds on average; two tiles meet in one block of work.
TILE_ROWS = 2048


def in_tiles(rows: DataFrame, keys: list[str], id_column: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal the rows of each group of equal keys into blocks, so that every two rows of a group meet
    in one block at least and no block grows with its group.

    Adds the columns `own_tile`, `tile` and `other_tile`: where the row belongs, and which two tiles
    meet in the block. Rows of the same tile meet in several blocks, others in one. In a group of one
    tile each row stands once; in one of k tiles, it stands in k blocks.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("rows_of_key")).where(F.col("rows_of_key") > tile_rows)
    large = stored(counts.select(*keys, F.ceil(F.col("rows_of_key") / tile_rows).cast("int").alias("tiles")))
    known = rows.join(large, keys, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64(id_column), F.col("tiles")).cast("int")
    dealt = known.withColumn("own_tile", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return dealt.select(*rows.columns, "own_tile", F.least("own_tile", "met").alias("tile"), F.greatest("own_tile", "met").alias("other_tile"))


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to size - 1 and links between them, the lowest item that each can reach."""
    lowest = np.arange(size)
    while True:
        least = np.minimum(lowest[left], lowest[right])
        new = lowest.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, lowest):
            return lowest
        lowest = new


def components(links: DataFrame) -> DataFrame:
    """The lowest id that each linked id can reach, itself included: rows `id`, `component_id`.

    `links` has pairs of ids in its first two columns; nulls link nothing. Alternates two steps until
    nothing changes: every id ties its higher neighbours, then its lower ones, to the lowest neighbour
    it knows. Path lengths shrink by a constant factor each time, so long chains take few rounds.
    """
    first, second = (F.col(name) for name in links.columns[:2])
    edges = links.where(first != second).select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct()
    before = None
    while True:
        edges = checkpointed(edges)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(edges.select("low", "low").distinct())
        before = state
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).union(edges.select("low", "high"))
        lowest = both.groupBy("id").agg(F.min("other").alias("lowest")).select("id", F.least("id", "lowest").alias("lowest"))
        raised = both.where("other > id").join(lowest, "id").select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct()
        floor = raised.groupBy("high").agg(F.min("low").alias("floor"))
        lowered = raised.join(floor, "high").select(F.when(F.col("low") == F.col("floor"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("floor").alias("low"))
        edges = lowered.union(floor.select("high", F.col("floor").alias("low"))).distinct()
