"""Jobs that store results and read them back: enrichment, CSV export, splits, feed merges."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.functions.ip import ip_to_int
from fraudlens.operators import cleaning, feed, geo
from fraudlens.plans import modeling
from fraudlens.session import fresh_dir
from fraudlens.sources import sinks
from fraudlens.sources.tables import Tables, read_text_csv

log = logging.getLogger(__name__)


def enrich_and_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean purchases, attach countries, write the enriched table and report unconvertible IPs."""
    t = Tables(spark, root)
    clean = cleaning.clean_purchases(t.purchases())
    out_dir = out_dir or fresh_dir(spark, "enriched")
    enriched = geo.enrich_with_country(clean, t.ip_ranges())
    stored = sinks.write_table(enriched, os.path.join(out_dir, "enriched"))
    bad_ips = stored.where(ip_to_int(F.col("ip_address")).isNull()).count()
    sinks.write_summary(spark, {"rows": stored.count(), "unconvertible_ips": bad_ips},
                        os.path.join(out_dir, "summary"))
    return stored


def enrich_exports(spark: SparkSession, purchases_csv: str, ranges_csv: str, out_dir: str) -> DataFrame:
    """Raw CSV exports to the enriched table: every field is read as text, typed, cleaned and given a country."""
    text = read_text_csv(spark, purchases_csv, schemas.PURCHASE_COLUMNS)
    typed = text.select(*[feed.typed_value(c).alias(c) for c in schemas.PURCHASE_COLUMNS])
    bounds = ["lower_bound_ip_address", "upper_bound_ip_address"]
    ranges = read_text_csv(spark, ranges_csv, [*bounds, "country"])
    ranges = ranges.select(*[F.col(b).try_cast("double").try_cast("bigint").alias(b) for b in bounds], "country")
    return sinks.write_table(geo.enrich_with_country(cleaning.clean_purchases(typed), ranges), os.path.join(out_dir, "enriched"))


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Enriched purchases written as headed CSV and read back with the enriched schema."""
    from fraudlens.plans.preparation import enriched
    out_dir = out_dir or fresh_dir(spark, "csv")
    return sinks.export_csv(enriched(spark, root), os.path.join(out_dir, "enriched_csv"))


def stored_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scaled rows written partitioned by split beside the ordered feature names, read back."""
    out_dir = out_dir or fresh_dir(spark, "splits")
    split, vocab = modeling.split_features(spark, root)
    scaled, _ = modeling.scaling.standard_scale(split, width=len(vocab.feature_names))
    rows = scaled.select(*modeling.CLEAN_COLUMNS, "split", "label", "scaled")
    sinks.write_feature_names(spark, vocab.feature_names, os.path.join(out_dir, "feature_names"))
    sinks.write_table(rows, os.path.join(out_dir, "rows"), partition_by=["split"])
    back = spark.read.parquet(os.path.join(out_dir, "rows"))
    return back.select(*modeling.CLEAN_COLUMNS, "split", "label", "scaled")


def typed_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.type_feed(Tables(spark, root).purchase_feed())


def feed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return feed.coerce_timestamps(Tables(spark, root).purchase_feed())


def ingest_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Type and validate upload lines; write accepted lines and a quarantine with reasons."""
    out_dir = out_dir or fresh_dir(spark, "feed")
    judged = feed.judge_feed(Tables(spark, root).purchase_feed())
    accepted = sinks.write_table(feed.accepted_lines(judged), os.path.join(out_dir, "accepted"))
    rejected = sinks.write_table(feed.rejected_lines(judged), os.path.join(out_dir, "quarantine"))
    counts = {"accepted": accepted.count(), "rejected": rejected.count()}
    sinks.write_summary(spark, counts, os.path.join(out_dir, "summary"))
    return accepted


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return feed.rejected_lines(feed.judge_feed(Tables(spark, root).purchase_feed()))


def merge_into_history(spark: SparkSession, history_path: str, lines: DataFrame) -> dict:
    """Append to the history table the lines it does not hold yet; returns inserted/skipped counts.

    The anti-join is computed and cut from the table's lineage before the append,
    so the append never reads files it is writing.
    """
    history = spark.read.parquet(history_path)
    new_rows = feed.new_history_rows(history, lines)
    staged_path = history_path.rstrip("/") + f"_staged_{os.urandom(6).hex()}"
    staged = sinks.write_table(new_rows, staged_path)
    inserted = staged.count()
    considered = lines.count()
    staged.write.mode("append").parquet(history_path)
    return {"inserted": inserted, "skipped": considered - inserted}


def merged_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned history plus accepted feed lines not yet present, written and read back."""
    out_dir = out_dir or fresh_dir(spark, "history")
    t = Tables(spark, root)
    history_path = os.path.join(out_dir, "history")
    sinks.write_table(cleaning.clean_purchases(t.purchases()), history_path)
    accepted = feed.accepted_lines(feed.judge_feed(t.purchase_feed()))
    first = merge_into_history(spark, history_path, accepted)
    again = merge_into_history(spark, history_path, accepted)
    sinks.write_summary(spark, {"first_merge": first, "repeat_merge": again}, os.path.join(out_dir, "summary"))
    if again["inserted"]:
        raise RuntimeError("merging the same feed twice inserted rows")
    return spark.read.parquet(history_path).select(*schemas.PURCHASE_COLUMNS)
