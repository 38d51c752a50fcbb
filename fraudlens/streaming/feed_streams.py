"""Structured Streaming over arriving purchase upload files.

Stages are separate streaming queries joined by Parquet file sinks, whose commit
logs make each stage exactly-once and let the next stage read it as a stream:

    landing files -> ingest (accepted / quarantine) -> dedup (first arrival)
                  -> geo enrichment, velocity, risk alerts, country totals,
                     hourly windows (with a late-line side output), history merge

Every query has its own checkpoint, runs with an available-now trigger and can be
stopped and restarted at any point: progress resumes from the checkpoint and the
sinks ignore replayed batches. Stages that look up earlier lines write a folder for
each batch; run a stage again after a failure before the stages that read it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schemas
from fraudlens.functions import time as tf
from fraudlens.functions.ip import ip_to_int
from fraudlens.operators import feed, geo
from fraudlens.operators.rules import BURST_MIN_OTHERS, FAST_SIGNUP_SECONDS, NIGHT_LAST_HOUR
from fraudlens.plans.storage import merge_into_history
from fraudlens.session import path_exists
from fraudlens.sources import sinks
from fraudlens.streaming.state import first_arrivals, trailing_counts

TYPED_FEED = T.StructType(
    [f for f in schemas.PURCHASE_FEED.fields if f.name in schemas.FEED_KEYS]
    + [T.StructField(f.name, f.dataType) for f in schemas.PURCHASES.fields])
BY_BATCH = ("dedup", "velocity", "alerts")  # stages with a folder for each batch
LATE_AFTER_MICROS = 48 * tf.MICROS_PER_HOUR
DAY_MICROS = 24 * tf.MICROS_PER_HOUR


class FeedStreams:
    """The streaming jobs of one landing folder, writing under `out_dir`."""

    def __init__(self, spark: SparkSession, landing: str, ip_ranges: DataFrame, out_dir: str,
                 files_per_trigger: int | None = 1):
        self.spark = spark
        self.landing = landing
        self.ip_ranges = ip_ranges
        self.out = out_dir
        self.files_per_trigger = files_per_trigger

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _checkpoint(self, name: str) -> str:
        return os.path.join(self.out, "_checkpoints", name)

    def _read(self, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(path)

    def _to_files(self, df: DataFrame, name: str) -> None:
        q = (df.writeStream.format("parquet").option("checkpointLocation", self._checkpoint(name))
             .outputMode("append").trigger(availableNow=True).start(self.path(name)))
        q.awaitTermination()

    def _to_table(self, df: DataFrame, name: str, mode: str = "complete") -> None:
        """Write the full current result of an aggregate on every batch (idempotent on replay)."""
        target = self.path(name)

        def write(batch: DataFrame, _batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(target)

        q = (df.writeStream.foreachBatch(write).option("checkpointLocation", self._checkpoint(name))
             .outputMode(mode).trigger(availableNow=True).start())
        q.awaitTermination()

    def _to_batches(self, df: DataFrame, name: str, result: Callable[[DataFrame, int], DataFrame]) -> None:
        """Write result(batch, batch_id) to a folder for each batch; a replayed batch that is complete stays as it is."""
        def write(batch: DataFrame, batch_id: int) -> None:
            target = self._batch_path(name, batch_id)
            if not path_exists(self.spark, os.path.join(target, "_SUCCESS")):
                result(batch, batch_id).write.mode("overwrite").parquet(target)

        q = (df.writeStream.foreachBatch(write).option("checkpointLocation", self._checkpoint(name))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def _batch_path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.path(name), f"batch-{batch_id}")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", name in BY_BATCH).parquet(self.path(name))

    # ingest ---------------------------------------------------------------
    def run_ingest(self) -> None:
        self._to_files(feed.accepted_lines(self._judged()), "accepted")
        self._to_files(feed.rejected_lines(self._judged()), "quarantine")

    def _judged(self) -> DataFrame:
        """Landed lines with their verdict; an upload may be one large file, so its lines are dealt to all tasks."""
        raw = self._read(self.landing, schemas.PURCHASE_FEED, self.files_per_trigger)
        return feed.judge_feed(raw.repartition(self.spark.sparkContext.defaultParallelism))

    # dedup ----------------------------------------------------------------
    def run_dedup(self) -> None:
        def new_purchases(batch: DataFrame, batch_id: int) -> DataFrame:
            earlier = [self._batch_path("dedup", i) for i in range(batch_id)]
            stored = self.spark.read.schema(TYPED_FEED).parquet(*earlier) if earlier else batch.limit(0)
            return first_arrivals(batch, stored)

        self._to_batches(self._read(self.path("accepted"), TYPED_FEED), "dedup", new_purchases)

    def _dedup(self) -> DataFrame:
        return self.spark.readStream.schema(TYPED_FEED).option("recursiveFileLookup", True).parquet(self.path("dedup"))

    def _with_country(self, lines: DataFrame) -> DataFrame:
        lookup = geo.build_lookup(self.ip_ranges)
        return geo.attach_country(lines.withColumn("ip_int", ip_to_int(F.col("ip_address"))), lookup)

    # geo ------------------------------------------------------------------
    def run_geo(self) -> None:
        enriched = self._with_country(self._dedup())
        self._to_files(enriched.select("upload_id", "line_no", "user_id", "ip_int", "country"), "geo")

    # trailing counts ------------------------------------------------------
    def run_velocity(self, window_hours: int = 24) -> None:
        def counted(batch: DataFrame, _batch_id: int) -> DataFrame:
            lines = batch.select("upload_id", "line_no", "user_id", "purchase_time", "received_at")
            return trailing_counts(lines, self.table("dedup"), window_hours * tf.MICROS_PER_HOUR,
                                   f"txn_count_{window_hours}h").drop("received_at")

        self._to_batches(self._dedup(), "velocity", counted)

    def run_alerts(self) -> None:
        def alerts(batch: DataFrame, _batch_id: int) -> DataFrame:
            tss = tf.time_since_signup(F.col("signup_time"), F.col("purchase_time"))
            lines = batch.select(
                "upload_id", "line_no", "user_id", "purchase_time", "received_at",
                F.coalesce(tss < FAST_SIGNUP_SECONDS, F.lit(False)).alias("fast_signup"),
                F.coalesce(tf.hour_of_day(F.col("purchase_time")) <= NIGHT_LAST_HOUR, F.lit(False)).alias("night"))
            recent = trailing_counts(lines, self.table("dedup"), tf.MICROS_PER_HOUR, "_recent")
            flagged = recent.select("upload_id", "line_no", "user_id", "fast_signup",
                                    (F.col("_recent") >= BURST_MIN_OTHERS).alias("burst"), "night")
            hits = F.col("fast_signup").cast("int") + F.col("burst").cast("int") + F.col("night").cast("int")
            return flagged.withColumn("rules_hit", hits.cast("int")).where(F.col("rules_hit") > 0)

        self._to_batches(self._dedup(), "alerts", alerts)

    # aggregates -----------------------------------------------------------
    def run_country_stats(self) -> None:
        enriched = self._with_country(self._dedup())
        stats = enriched.groupBy("country").agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col("class") == 1).alias("fraud_count"))
        self._to_table(stats, "country_stats")

    def country_stats(self) -> DataFrame:
        t = self.table("country_stats")
        return t.select("country", "total_transactions", "fraud_count",
                        (F.col("fraud_count") / F.col("total_transactions")).alias("fraud_rate"))

    def run_hourly(self) -> None:
        lines = self._dedup()
        start = tf.floor_to(F.col("purchase_time"), tf.MICROS_PER_HOUR)
        windowed = lines.withColumn("window_start", start).withColumn(
            "window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
        late_micros = tf.epoch_micros(F.col("received_at")) - tf.epoch_micros(F.col("window_end"))
        late = late_micros > LATE_AFTER_MICROS
        self._to_files(windowed.where(late), "late_lines")
        lines = self._dedup()
        windowed = lines.withColumn("window_start", start).withColumn(
            "window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
        on_time = windowed.where(~late)
        counts = on_time.groupBy("window_start", "window_end").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("class") == 1).alias("fraud_lines"))
        self._to_table(counts, "hourly")

    # history --------------------------------------------------------------
    def run_history(self, history_path: str) -> None:
        accepted = self._read(self.path("accepted"), TYPED_FEED)
        spark = self.spark

        def merge(batch: DataFrame, _batch_id: int) -> None:
            counts = merge_into_history(spark, history_path, batch)
            sinks.log.info("history merge: %s", counts)

        q = (accepted.writeStream.foreachBatch(merge).option("checkpointLocation", self._checkpoint("history"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
