"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For each of the fingerprint's
slots every word draws, from a hash of the word and the slot, two gamma values and a uniform one;
they turn its weight into a sample value, and the slot keeps the least. Two documents agree in a
slot with the probability of their generalised Jaccard similarity: the sum of the words' smaller
weights divided by the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import let

#: Hexadecimal digits of a slot.
SLOT_HEX = 4
#: Slots that one aggregation computes side by side. With more, its generated method outgrows the JIT compiler.
SIDE_BY_SIDE = 8
#: Bits that choose one of the gamma values.
GAMMA_BITS = 14


def weighted_words(text: Column) -> Column:
    """Array of structs: hash `h` of each distinct word of a text and log `w` of its count."""
    hashes = F.sort_array(F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    firsts = lambda s: F.filter(F.transform(s, lambda h, i: F.when((i == 0) | (F.get(s, i - 1) != h), i)), lambda i: i.isNotNull())
    return let(hashes, lambda s: let(firsts(s), lambda f: F.transform(f, lambda i, k: F.struct(
        F.get(s, i).alias("h"), F.log((F.coalesce(F.get(f, k + 1), F.size(s)) - i).cast("double")).alias("w")))))


def _gamma_values(spark: SparkSession) -> tuple[Column, Column]:
    """Arrays of 2^14 gamma values of shape 2 and of their logs, to draw from.

    Such a value is the sum of two exponential ones, so minus the log of a product of two uniform
    numbers. Both run over the same 128 steps. Each array is computed once, before the query that uses it.
    """
    uniform = lambda n: (n + F.lit(0.5)) / F.lit(128.0)
    values = F.transform(F.sequence(F.lit(0), F.lit((1 << GAMMA_BITS) - 1)),
                         lambda i: -F.log(uniform(i.bitwiseAND(F.lit(127))) * uniform(F.shiftright(i, 7))))
    once = spark.range(1)
    return once.select(values).scalar(), once.select(F.transform(values, lambda v: F.log(v))).scalar()


def _sample(slot: Column, gammas: Column, logs: Column) -> Column:
    """Log of a word's sample value for one slot, from columns _h and _w.

    The hash of word and slot picks two of the gamma values and gives sixteen bits to the uniform one.
    """
    bits = F.xxhash64("_h", slot)
    drawn = lambda shift: F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << GAMMA_BITS) - 1)).cast("int")
    r, log_c = F.get(gammas, drawn(0)), F.get(logs, drawn(GAMMA_BITS))
    beta = F.shiftrightunsigned(bits, 48) * F.lit(1 / 65536)
    steps = F.when(F.col("_w") == 0, F.lit(1.0)).otherwise(F.floor(F.col("_w") / r + beta) + F.lit(1.0))  # most words occur once
    return log_c - r * (steps - beta)


def fingerprints(documents: DataFrame, slots: int = 64) -> DataFrame:
    """The other columns of `documents` (text, ...) with the `fingerprint` of the text.

    A fingerprint has four hexadecimal digits per slot. Null counts as empty; all texts without
    words have one fingerprint. Rows equal in all columns give one row, so a column with a key
    keeps them apart. Rows that are already partitioned by some of their columns are not moved.
    """
    kept = [c for c in documents.columns if c not in ("text", "fingerprint")]
    words = documents.select(*kept, F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"), F.explode(weighted_words(F.coalesce("text", F.lit("")))).alias("_x"))
    parts = -(-slots // SIDE_BY_SIDE)
    gammas = _gamma_values(documents.sparkSession)
    least = (words.select(*kept, "_text", F.col("_x.h").alias("_h"), F.col("_x.w").alias("_w"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
             .groupBy(*kept, "_text", "_part").agg(*[F.min(_sample(F.col("_part") * SIDE_BY_SIDE + k, *gammas)).alias(f"_s{k}") for k in range(SIDE_BY_SIDE)]))
    digits = [F.lpad(F.hex(F.xxhash64(f"_s{k}").bitwiseAND(F.lit(16 ** SLOT_HEX - 1))), SLOT_HEX, "0") for k in range(SIDE_BY_SIDE)]
    whole = F.concat(*[F.max(F.when(F.col("_part") == p, F.col("_digits"))) for p in range(parts)])
    return (least.select(*kept, "_text", "_part", F.concat(*digits).alias("_digits")).groupBy(*kept, "_text")
            .agg(F.substring(whole, 1, slots * SLOT_HEX).alias("fingerprint")).drop("_text"))


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree."""
    slots = (F.length(a) / SLOT_HEX).cast("int")
    same = F.filter(F.sequence(F.lit(0), slots - 1), lambda k: F.substring(a, k * SLOT_HEX + 1, F.lit(SLOT_HEX)) == F.substring(b, k * SLOT_HEX + 1, F.lit(SLOT_HEX)))
    return F.size(same) / slots
