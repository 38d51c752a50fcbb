"""Rings of accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.text import strip_ws
from fraudlens.operators.components import connected_components, cut_lineage


def account_rings(purchases: DataFrame) -> DataFrame:
    """Accounts joined by shared devices, directly or through others, with the size and frauds of their ring.

    Each account of a device is linked to the device's smallest account, so a device that a hundred thousand
    accounts share gives as many links, not all their pairs. Repeated rows count once; null and empty devices
    link nothing.
    """
    rows = cut_lineage(purchases.dropDuplicates().select("user_id", strip_ws(F.col("device_id")).alias("device"), (F.col("class") == 1).alias("fraud"))
                       .groupBy("user_id", "device").agg(F.count("*").alias("purchases"), F.count_if("fraud").alias("frauds")))
    used = rows.where(F.col("device") != "").select("user_id", "device")
    first = used.groupBy("device").agg(F.min("user_id").alias("first"))
    links = used.join(first, "device").where("user_id <> first").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    members = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("ring_id"))
    accounts = rows.groupBy("user_id").agg(F.sum("purchases").alias("purchases"), F.sum("frauds").alias("frauds"))
    of_members = cut_lineage(members.join(accounts, "user_id"))
    rings = of_members.groupBy("ring_id").agg(F.count("*").alias("ring_accounts"), F.sum("purchases").alias("ring_purchases"), F.sum("frauds").alias("ring_frauds"))
    return of_members.select("user_id", "ring_id").join(rings, "ring_id").select("user_id", "ring_id", "ring_accounts", "ring_purchases", "ring_frauds")
