"""Streaming jobs over files arriving in a folder (or matching a glob)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelkit.functions import parsing as p
from parcelkit.operators import core, histograms
from parcelkit.operators import pages as page_ops
from parcelkit.sources.tables import ASSESSMENT_HISTORY_SCHEMA, PROPERTY_RECORDS_SCHEMA, ROLL_PAGES_SCHEMA
from parcelkit.streaming import versioned

CURRENT_COLUMNS = ["property_id", "parcel_number", "market_value", "sale_price", "owner_1", "location", "extracted_at"]
INGEST_COLUMNS = ["source", "page_id", "feature_index", "parcel_key", "geog"]


def _stream(spark: SparkSession, schema, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def property_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the current property table at ``table`` up to date from roll files at ``source``.

    The latest record per parcel is a streaming aggregate, ``max(struct(order,
    payload))``, held in the state store: a late, older record can never replace
    a newer one, and the result does not depend on arrival order. Each
    micro-batch's changed keys are merged into a new version of the table.
    """
    rows = _stream(spark, PROPERTY_RECORDS_SCHEMA, source, max_files)
    best = F.max(F.struct(
        F.col("extracted_at").alias("o0"), p.money("market_value").alias("o1"), F.col("objectid").alias("o2"),
        p.money("market_value").alias("market_value"), p.money("sale_price").alias("sale_price"),
        F.col("owner_1").alias("owner_1"), F.col("location").alias("location"),
        F.col("extracted_at").alias("extracted_at"),
    )).alias("_best")
    latest = rows.groupBy("parcel_number").agg(best).select(
        F.col("parcel_number").alias("property_id"), "parcel_number",
        "_best.market_value", "_best.sale_price", "_best.owner_1", "_best.location", "_best.extracted_at",
    )

    def merge(batch: DataFrame, epoch: int) -> None:
        versioned.merge_by_key(batch.sparkSession, table, batch, ["property_id"], epoch)

    return _run(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def tax_year_bins_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain the per-year value histogram at ``table`` as history files arrive.

    A streaming count per (year, bin): every row is counted once whatever its
    lateness (there is no watermark; the state is one row per bin), and each
    micro-batch's changed bins are merged into a new version of the table.
    """
    rows = core.typed_history(_stream(spark, ASSESSMENT_HISTORY_SCHEMA, source, max_files))
    bins = histograms.tax_year_assessment_bins(rows)

    def merge(batch: DataFrame, epoch: int) -> None:
        versioned.merge_by_key(batch.sparkSession, table, batch, ["tax_year", "lower_bound"], epoch)

    return _run(bins.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def page_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Prepare raw pages into flat records as fetches arrive.

    The chosen fetch of each (source, page_no) is the latest status-200 one, a
    streaming aggregate kept in the state store. When a later fetch replaces a
    page, the page's previous rows are removed and its new features added, so a
    retried page never leaves stale rows. Bad fetches go to ``quarantine``.
    """
    fetched = _stream(spark, ROLL_PAGES_SCHEMA, source, max_files)
    ok = fetched.where(F.col("http_status") == page_ops.OK_STATUS)
    chosen = ok.groupBy("source", "page_no").agg(
        F.max(F.struct("fetched_at", "page_id", "body")).alias("_best")
    ).select("source", "page_no", "_best.page_id", "_best.fetched_at", "_best.body")

    def merge(batch: DataFrame, epoch: int) -> None:
        features = ingest_rows(batch)
        versioned.replace_groups(batch.sparkSession, table, features, batch.select("source", "page_no"),
                                 ["source", "page_no"], epoch)

    return _run(chosen.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


def page_quarantine_stream(spark: SparkSession, source: str, quarantine: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append every fetch that cannot feed the prepare jobs (failed status, unparsable
    body, no features array) to ``quarantine``, with its reason.

    A stateless stream into Parquet files: the file sink's own log makes each
    fetch appear exactly once across restarts.
    """
    fetched = _stream(spark, ROLL_PAGES_SCHEMA, source, max_files)
    bad = page_ops.classify_fetches(fetched).where(F.col("reason").isNotNull()).select(
        "page_id", "source", "page_no", "fetched_at", "http_status", "reason"
    )
    writer = bad.writeStream.format("parquet").option("path", quarantine).outputMode("append")
    return _run(writer, checkpoint, available_now)


def ingest_rows(snapshot: DataFrame) -> DataFrame:
    """Flat rows of the three prepare jobs, unioned: source, page_no, page_id, feature_index, parcel_key, geog."""
    props = page_ops.exploded_features(snapshot, "properties").select(
        F.lit("properties").alias("source"), "page_id", "feature_index",
        F.col("_rec.parcel_number").alias("parcel_key"), F.col("_geom").alias("geog"),
    )
    hist = page_ops.exploded_features(snapshot, "assessments").select(
        F.lit("assessments").alias("source"), "page_id", "feature_index",
        F.col("_rec.parcel_number").alias("parcel_key"), F.lit(None).cast("string").alias("geog"),
    )
    parcels = page_ops.exploded_features(snapshot, "parcels").select(
        F.lit("parcels").alias("source"), "page_id", "feature_index",
        F.col("_rec.brt_id").alias("parcel_key"), F.col("_geom").alias("geog"),
    )
    page_no = snapshot.select(F.col("page_id").alias("_pid"), "page_no")
    rows = props.unionByName(hist).unionByName(parcels)
    return rows.join(page_no, rows["page_id"] == page_no["_pid"]).drop("_pid")
