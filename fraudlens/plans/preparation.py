"""Preparation jobs over a folder of input tables: cleaning, enrichment and profiles.

Each job takes a SparkSession and the folder holding the Parquet tables, and
returns a lazy DataFrame (fitting steps such as medians or the range lookup run
their small aggregates when the job is built).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import time as tf
from fraudlens.functions.ip import ip_to_int
from fraudlens.operators import cleaning, drift, features, feed, geo, profile, rings
from fraudlens.sources.tables import Tables, load_ip_ranges


def cleaned(spark: SparkSession, root: str, exact_median: bool = True) -> DataFrame:
    return cleaning.clean_purchases(Tables(spark, root).purchases(), exact_median)


def enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo.enrich_with_country(cleaning.clean_purchases(t.purchases()), t.ip_ranges())


def stripped_purchases(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.strip_strings(Tables(spark, root).purchases())


def median_filled_purchases(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_median(Tables(spark, root).purchases(), exact=True)


def approx_median_filled_purchases(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_median(Tables(spark, root).purchases(), exact=False)


def mode_filled_purchases(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_mode(cleaning.strip_strings(Tables(spark, root).purchases()))


def complete_purchases(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete(Tables(spark, root).purchases())


def distinct_purchases(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.remove_duplicates(Tables(spark, root).purchases())


def ip_integers(spark: SparkSession, root: str) -> DataFrame:
    ips = Tables(spark, root).purchases().select("ip_address").where(F.col("ip_address").isNotNull())
    return ips.distinct().select("ip_address", ip_to_int(F.col("ip_address")).alias("ip_int"))


def raw_purchases_with_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo.geo_range_join(t.purchases(), t.ip_ranges())


def model_columns(spark: SparkSession, root: str) -> DataFrame:
    return features.select_model_columns(enriched(spark, root))


def country_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.country_fraud_stats(enriched(spark, root))


def countries_by_fraud_count(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    return profile.top_countries_by_count(country_stats(spark, root), top_n)


def countries_by_fraud_rate(spark: SparkSession, root: str, min_transactions: int = 100,
                            top_n: int = 15) -> DataFrame:
    return profile.top_countries_by_rate(country_stats(spark, root), min_transactions, top_n)


def fraud_hotspot_countries(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    """Raw purchases and IP ranges to the countries with the most fraud."""
    return countries_by_fraud_count(spark, root, top_n)


def purchase_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.quality_profile(t.purchases(), enriched(spark, root))


def purchase_quality_approx(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profile.quality_profile(t.purchases(), enriched(spark, root), approximate=True)


def cleaned_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_distribution(cleaned(spark, root))


def fraud_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return profile.fraud_rate_by_columns(cleaned(spark, root), ["source", "browser", "sex"])


def fraud_rate_by_time(spark: SparkSession, root: str) -> DataFrame:
    return profile.fraud_rate_by_time(cleaned(spark, root))


def category_top_values(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    return profile.top_category_values(cleaned(spark, root), ["source", "browser", "sex"], n)


def purchase_hours(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).purchases()
    return p.select("user_id", "signup_time", "purchase_time",
                    tf.hour_of_day(F.col("purchase_time")).alias("hour_of_day"))


def purchase_weekdays(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).purchases()
    return p.select("user_id", "signup_time", "purchase_time",
                    tf.day_of_week(F.col("purchase_time")).alias("day_of_week"))


def purchase_signup_delays(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).purchases()
    return p.select("user_id", "signup_time", "purchase_time",
                    tf.time_since_signup(F.col("signup_time"), F.col("purchase_time")).alias("time_since_signup"))


def purchase_velocity(spark: SparkSession, root: str, window_hours: int = 24) -> DataFrame:
    p = Tables(spark, root).purchases().select("user_id", "purchase_time")
    return features.add_transaction_velocity(p, window_hours)


def typed_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    return load_ip_ranges(Tables(spark, root).ip_ranges())


def card_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).card_txns()



def account_rings(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in rings that share devices."""
    return rings.account_rings(Tables(spark, root).purchases())


def upload_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far uploaded purchases have moved from the history."""
    t = Tables(spark, root)
    uploaded = feed.first_arrivals(feed.accepted_lines(feed.judge_feed(t.purchase_feed())))
    both = (enriched(spark, root), geo.enrich_with_country(uploaded, t.ip_ranges()))
    old, new = (features.add_time_features(features.add_time_since_signup(rows)) for rows in both)
    return drift.feature_drift(old, new, ["purchase_value", "age", "time_since_signup", "hour_of_day", "day_of_week"],
                               ["source", "browser", "sex", "country"])
