"""IP-to-country lookup as a bucketed range join.

Semantics: for an IP, the candidate range is the one with the greatest lower bound
at or below the IP (ties: greatest upper bound, then greatest country, null lowest).
The IP matches when it is at most that range's upper bound and the country is not
null; everything else is 'Unknown'.

Plan: the lookup keeps one range per lower bound and clips each range to end before
the next lower bound. Clipped ranges are disjoint and reproduce the rule exactly
(an empty or null-country range still shadows the IPs above its lower bound). Each
clipped range is exploded over fixed-size IP buckets (ip >> bits), so the fact side
joins on an equality key plus a `between` residual: a hash join instead of a nested
loop, and each fact row has exactly one bucket, so no row is duplicated. The lookup
is broadcast only when its exploded size is under a row limit; above it the same
equi-join runs as a shuffle join, which adaptive execution can split when skewed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.ip import ip_to_int
from fraudlens.sources.tables import load_ip_ranges

UNKNOWN = "Unknown"


@dataclass
class RangeLookup:
    """Clipped, bucketed IP ranges ready to join."""

    buckets: DataFrame
    bits: int
    rows: int
    broadcast: bool


def clip_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint ranges (lo, hi, country) that give the same answer as the raw table.

    The `lead` window runs over the lookup only (one row per lower bound).
    """
    typed = load_ip_ranges(ranges).where(F.col("lower_bound_ip_address").isNotNull())
    per_lower = typed.groupBy(F.col("lower_bound_ip_address").alias("lo")).agg(
        F.max(F.struct(F.col("upper_bound_ip_address").alias("hi"), F.col("country"))).alias("best"))
    nxt = F.lead("lo").over(Window.orderBy("lo"))
    clipped = per_lower.select(
        "lo", F.col("best.country").alias("country"),
        F.least(F.col("best.hi"), F.coalesce(nxt - 1, F.col("best.hi"))).alias("hi"))
    return clipped.where(F.col("country").isNotNull() & (F.col("hi") >= F.col("lo")))


def build_lookup(ranges: DataFrame, bits: int | None = None, max_broadcast_rows: int = 2_000_000,
                 buckets_per_range: int = 4) -> RangeLookup:
    """Clip and bucket the ranges, choosing the bucket width from the lookup's span.

    With n ranges spanning S addresses, bits = ceil(log2(S / (buckets_per_range * n)))
    keeps the exploded lookup near (1 + buckets_per_range) * n rows while each bucket
    holds about one range. Only this small summary of the lookup reaches the driver.
    """
    clipped = clip_ranges(ranges).cache()
    summary = clipped.agg(F.count(F.lit(1)).alias("n"), F.min("lo").alias("lo"),
                          F.max("hi").alias("hi")).first()
    n = int(summary["n"] or 0)
    if bits is None:
        span = (summary["hi"] - summary["lo"] + 1) if n else 1
        bits = 0
        while (span >> bits) > max(1, buckets_per_range * n) and bits < 62:
            bits += 1
    bucketed = clipped.select(
        F.explode(F.sequence(F.shiftright("lo", bits), F.shiftright("hi", bits))).alias("bucket"),
        "lo", "hi", "country")
    exploded_rows = n + (((summary["hi"] - summary["lo"]) >> bits) if n else 0) + n
    return RangeLookup(bucketed, bits, exploded_rows, exploded_rows <= max_broadcast_rows)


def attach_country(facts: DataFrame, lookup: RangeLookup, ip_col: str = "ip_int",
                   country_col: str = "country") -> DataFrame:
    """Left range join of facts on an integer IP column; misses get 'Unknown'."""
    right = lookup.buckets.select(
        F.col("bucket").alias("_bucket"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
        F.col("country").alias("_country"))
    if lookup.broadcast:
        right = F.broadcast(right)
    keyed = facts.withColumn("_bucket", F.shiftright(F.col(ip_col), lookup.bits))
    cond = ((keyed["_bucket"] == right["_bucket"])
            & (keyed[ip_col] >= right["_lo"]) & (keyed[ip_col] <= right["_hi"]))
    joined = keyed.join(right, cond, "left")
    return joined.select(
        *[keyed[f"`{c}`"] for c in facts.columns],
        F.coalesce(right["_country"], F.lit(UNKNOWN)).alias(country_col))


def geo_range_join(purchases: DataFrame, ranges: DataFrame, ip_col: str = "ip_address",
                   keep_ip_int: bool = True, lookup: RangeLookup | None = None) -> DataFrame:
    """Attach the integer IP (optional) and country to every row; row count is kept."""
    lookup = lookup or build_lookup(ranges)
    with_ip = purchases.withColumn("ip_int", ip_to_int(F.col(ip_col)))
    out = attach_country(with_ip, lookup)
    return out if keep_ip_int else out.drop("ip_int")


def enrich_with_country(cleaned: DataFrame, ranges: DataFrame,
                        lookup: RangeLookup | None = None) -> DataFrame:
    """Cleaned purchases plus country."""
    return geo_range_join(cleaned, ranges, keep_ip_int=False, lookup=lookup)
