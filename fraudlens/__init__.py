"""fraudlens: fraud analytics for purchase tables, written as Spark DataFrame jobs.

The package cleans and profiles purchases, maps IP addresses to countries with a
bucketed range join, derives time and velocity features, splits, scales and
rebalances training rows, scores and evaluates classifiers, explains their
predictions, and ingests raw upload feeds in batch or as a stream.
"""

__all__ = ["schemas"]
