"""Quality rules for documents: repetition counts, and divergence from reference texts.

A document's characters fall into classes and some of its words are among the common words of
a language. Both histograms are compared with those of the corpus in each language by
Jensen-Shannon distance. A document that is far from every language is not prose.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import WORD, cut_lineage, let

#: Frequent function words by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "with", "be", "on", "by", "this"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}
#: Classes of characters that are rare in prose; symbols come first, all other characters form one more class.
CHARACTER_CLASSES = ["[#*$%&|<>]", "[A-ZÀ-ÖØ-Þ]", "[0-9]", "[.,;:?!'\"()=-]"]
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _repeat_words(hashes: Column) -> Column:
    """Words in windows of five that a text holds twice or more, from its words' hashes.

    Neighbouring hashes are combined to pairs, fours and fives. Most texts repeat no four words
    and need no more than that.
    """
    def joined(left: Column, right: Column, ahead: int) -> Column:
        """Hashes of each item of `left` with the item of `right` so many places later."""
        n = F.greatest(F.size(right) - ahead, F.lit(0))
        return F.zip_with(F.slice(left, 1, n), F.slice(right, ahead + 1, n), lambda x, y: F.xxhash64(x, y))

    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(F.transform(s, lambda x, k: F.when(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])), lambda p: p.isNotNull()))
        return let(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    def from_fours(h: Column, fours: Column) -> Column:
        return F.when(F.size(F.array_distinct(fours)) == F.size(fours), 0).otherwise(let(joined(fours, h, 4), covered))

    return let(hashes, lambda h: let(let(joined(h, h, 1), lambda pairs: joined(pairs, pairs, 2)), lambda fours: from_fours(h, fours)))


def document_profiles(documents: DataFrame, common_words: Mapping[str, Sequence[str]]) -> DataFrame:
    """Counts of each document (doc_id, lang, text) on which the rules rest; null texts count as empty."""
    vocabulary = sorted({w for words in common_words.values() for w in words})
    rows = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"))
    repeated_lines = let(F.split("text", "\n"), lambda lines: F.when(F.size(F.array_distinct(lines)) == F.size(lines), 0).otherwise(
        let(F.filter(lines, lambda line: line.rlike(WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x)))))
    classes = F.array(*[F.regexp_count("text", F.lit(c)) for c in CHARACTER_CLASSES])
    common = let(F.filter("words", lambda w: w.isin(vocabulary)), lambda found: F.transform(
        F.array(*map(F.lit, vocabulary)), lambda v: F.size(found) - F.size(F.array_remove(found, v))))
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        _repeat_words(F.transform("words", lambda w: F.xxhash64(w))).cast("long").alias("n_repeat_words"),
        F.length("text").alias("_chars"), classes.alias("_classes"), common.alias("_common"),
    ).withColumn("n_symbols", F.col("_classes")[0].cast("long"))


def _shares(counts: Column, total: Column) -> Column:
    """Histogram with the rest of `total` as last bin, as shares."""
    rest = F.aggregate(counts, total.cast("long"), lambda left, x: left - x)
    return let(F.concat(counts.cast("array<double>"), F.array(rest.cast("double"))),
               lambda c: F.transform(c, lambda x: x / F.greatest(total, F.lit(1))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 if they are equal, 1 if they are disjoint."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def references(profiles: DataFrame, languages: Sequence[str]) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of character classes and common words over all rows of `profiles` in each language."""
    first = profiles.select(F.size("_common")).first()
    if first is None:
        return {}
    total = lambda name, n: F.array(*[F.sum(F.col(name)[i]) for i in range(n)])
    rows = (profiles.where(F.col("lang").isin(*languages)).groupBy("lang")
            .agg(F.sum("_chars").alias("c"), F.sum("n_words").alias("w"), total("_classes", len(CHARACTER_CLASSES)).alias("x"), total("_common", first[0]).alias("y")))
    shares = lambda counts, whole: [x / max(whole, 1) for x in [*counts, whole - sum(counts)]]
    return {r["lang"]: (shares(r["x"], r["c"]), shares(r["y"], r["w"])) for r in rows.collect()}


def rate(documents: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS, max_class_distance: float = 0.2,
         max_word_distance: float = 0.29, min_chars: int = 400, min_words: int = 60) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than ten words, or over 20 % of them in repeated windows), kept, class_distance and
    word_distance (to the nearest language; null below `min_chars` characters or `min_words`
    words, where a histogram says little and the document is not judged by it). The languages'
    histograms are sums over all documents that pass the base rules, one row for each language of
    `common_words`; the document's own lang is not used. Null texts count as empty; repeated rows
    are rated alike; without any reference all distances are null.
    """
    profiles = document_profiles(documents, common_words).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    profiles = cut_lineage(profiles)
    known = references(profiles.where(~F.col("base_failed")), sorted(common_words))

    def nearest(counts: str, total: str, which: int, least: int) -> Column:
        if not known:
            return F.lit(None).cast("double")
        best = let(_shares(F.col(counts), F.col(total)), lambda own: F.array_min(F.array(*[
            divergence(own, F.array(*map(F.lit, shares[which]))) for shares in known.values()])))
        return F.when(F.col(total) >= least, best)

    far = (F.coalesce(F.col("class_distance") > max_class_distance, F.lit(False))
           | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False)))
    return (profiles.withColumn("class_distance", nearest("_classes", "_chars", 0, min_chars))
            .withColumn("word_distance", nearest("_common", "n_words", 1, min_words))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance"))
