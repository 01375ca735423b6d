"""Latest-record selection: the current roll, snapshots and change logs.

"Latest" is decided by an ordering inside an aggregate, ``max(struct(order...,
payload...))`` per key. That runs as a partial aggregate on every partition
before the shuffle, so a key with millions of records costs one row per
partition, and the result is the same whatever order loads arrive or merge in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions import parsing as p


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column], payload: dict[str, Column]) -> DataFrame:
    """One row per key: the payload of the row that is greatest by ``order``.

    Ties in ``order`` go to the greater payload, field by field (NULL lowest).
    Returns the key columns and the payload columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    payload_fields = [c.alias(name) for name, c in payload.items()]
    best = F.max(F.struct(*order_fields, *payload_fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{n}").alias(n) for n in payload])


def record_order() -> list[Column]:
    """Order of roll records: load time, then money market value, then objectid text."""
    return [F.col("extracted_at"), p.money("market_value"), F.col("objectid")]


def full_record_order(columns: list[str]) -> list[Column]:
    """Like ``record_order``, then price, owner and location, then every column as text, so that any
    two records that differ have an order."""
    return [*record_order(), p.money("sale_price"), F.col("owner_1"), F.col("location"), *[F.col(c) for c in columns]]


def current_values(records: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Current value per parcel: money market_value of its latest record.

    ``property_id`` is the parcel number as given; ``current_value`` is DECIMAL(18,2).
    ``extra`` adds columns taken from the same winning record.
    """
    payload = {"current_value": p.money("market_value")}
    payload.update(extra or {})
    out = latest_per_key(
        records, "parcel_number", [F.col("extracted_at"), p.money("market_value")], payload
    )
    return out.withColumnRenamed("parcel_number", "property_id")


#: The columns of typed current rows that decide which of two is the later one.
CURRENT_ORDER = ["extracted_at", "market_value", "objectid", "sale_price", "owner_1", "location"]


def current_properties(records: DataFrame, more: list[str] | None = None) -> DataFrame:
    """The current roll: one row per parcel number, its latest record, typed. ``more`` adds columns as text."""
    payload = {
        "market_value": p.money("market_value"),
        "sale_price": p.money("sale_price"),
        "owner_1": F.col("owner_1"),
        "location": F.col("location"),
        "extracted_at": F.col("extracted_at"),
    }
    payload.update({column: F.col(column) for column in more or []})
    out = latest_per_key(records, "parcel_number", record_order(), payload)
    return out.select(F.col("parcel_number").alias("property_id"), "parcel_number", *payload)


def merge_current_properties(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of typed current rows into the current table by key.

    Both sides have the ``current_properties`` columns. The later record wins by
    (extracted_at, market_value); merging is order-free and idempotent.
    """
    both = current.unionByName(changes)
    payload = {c: F.col(c) for c in ("parcel_number", "market_value", "sale_price", "owner_1", "location", "extracted_at")}
    out = latest_per_key(both, "property_id", [F.col("extracted_at"), F.col("market_value")], payload)
    return out.select("property_id", "parcel_number", "market_value", "sale_price", "owner_1", "location", "extracted_at")


def snapshot_as_of(records: DataFrame, as_of: str) -> DataFrame:
    """The roll as it stood at ``as_of``: latest record per parcel among those loaded by then."""
    loaded = records.where(F.col("extracted_at") <= F.to_timestamp(F.lit(as_of)))
    return current_properties(loaded).select("property_id", "market_value", "owner_1", "extracted_at")


def change_log(records: DataFrame) -> DataFrame:
    """What changed between consecutive distinct records of each parcel.

    Exact repeats are folded first by ``dropDuplicates`` (an aggregate that
    combines on every partition before the shuffle), so however often a record
    repeats, the per-parcel window only orders that parcel's distinct loads.
    Records of one load are ordered as the current roll orders them, column by
    column if need be, so that the flags never depend on chance.
    """
    distinct = records.dropDuplicates()
    columns = [c for c in records.columns if c not in ("parcel_number", "extracted_at")]
    w = Window.partitionBy("parcel_number").orderBy(*[c.asc_nulls_first() for c in full_record_order(columns)])

    def prev(c: str) -> Column:
        return F.lag(c).over(w)

    def changed(c: str) -> Column:
        return ~F.col(c).eqNullSafe(prev(c))

    return distinct.select(
        "parcel_number",
        "extracted_at",
        changed("market_value").alias("value_changed"),
        changed("owner_1").alias("owner_changed"),
        (changed("sale_date") | changed("sale_price")).alias("sale_changed"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("_pos") > 1).drop("_pos")
