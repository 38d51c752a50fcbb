"""Language identification by known words, backing off to character n-grams.

The model holds, for each language, the log frequency of its most common words and character
n-grams. A known word scores by its own entry. An unseen word is cut into n-grams of the longest
length of which any is known, and scores by their mean.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: Scores of unseen words that a worker keeps before it starts anew.
REMEMBERED = 100_000


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams in each of `languages`, in that order."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    longest: int
    _seen: dict[str, tuple[float, ...]] = field(default_factory=dict, repr=False)

    def word_scores(self, word: str) -> tuple[float, ...]:
        known = self.words.get(word) or self._seen.get(word)
        if known is None:
            if len(self._seen) >= REMEMBERED:
                self._seen.clear()
            known = self._seen[word] = self._back_off(word)
        return known

    def _back_off(self, word: str) -> tuple[float, ...]:
        padded = f" {word} "
        for n in range(min(self.longest, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i:i + n]))]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found, strict=True))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language of a text and its probability; UNKNOWN and 0 without letters."""
        counts = Counter(LETTERS.findall(text.lower())) if text else None
        # The pattern also takes numbers such as a half or a square, which are no letters.
        if not counts or not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNKNOWN, 0.0
        totals = [0.0] * len(self.languages)
        for word, n in counts.items():
            for k, x in enumerate(self.word_scores(word)):
                totals[k] += n * x
        best = max(range(len(totals)), key=totals.__getitem__)
        return self.languages[best], 1 / sum(math.exp(max(x - totals[best], -700.0)) for x in totals)


def _log_frequencies(counts: DataFrame, kept: int, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Log frequencies of the `kept` most frequent terms of each language, from rows of lang, term, n.

    A term that a language lacks counts as half an occurrence there.
    """
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= kept).select("term").distinct()
    found: dict[str, dict[str, int]] = {}
    for r in counts.join(top, "term").collect():
        found.setdefault(r["term"], {})[r["lang"]] = r["n"]
    return {t: tuple(math.log(n.get(x, 0.5) / totals[x]) for x in languages) for t, n in found.items()}


def train(documents: DataFrame, max_documents: int = 3000, max_words: int = 20_000, max_grams: int = 20_000,
          longest: int = 4) -> LanguageModel:
    """A model learned from the rows of `documents` (text, lang) that have a text and a language.

    Fits on a sample of about `max_documents` different texts for each language, and at least one,
    chosen by a hash of the text; copies count once. Keeps `max_words` words and `max_grams` n-grams
    per language, so the model's size is bounded by the number of languages. It knows every language
    with a labelled text that has a letter.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"), F.min("hash").alias("least")).collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], {}, {}, longest)
    last = {r["lang"]: max(r["least"], min(2 ** 63 - 1, int(max_documents / max(1, r["texts"]) * 2 ** 64) - 2 ** 63)) for r in sizes}
    limit = F.element_at(F.create_map(*[F.lit(x).cast(t) for k in languages for x, t in ((k, "string"), (last[k], "long"))]), F.col("lang"))
    chosen = labelled.where(F.col("hash") <= limit).select("lang", "text").distinct()
    words = (chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
             .groupBy("lang", "term").agg(F.count("*").alias("n")).persist())
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda i: F.substring(padded, i, n))))
    grams = words.select("lang", "n", F.explode(grams).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n")).persist()
    try:
        return LanguageModel(languages, _log_frequencies(words, max_words, languages), _log_frequencies(grams, max_grams, languages), longest)
    finally:
        grams.unpersist()
        words.unpersist()


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score (0 to 1) for each text."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with lang_pred and score, replacing columns of these names.

    A null text, one without a letter, and any text under a model without languages is `und`, with
    score 0. Equal texts get equal results; ties go to the first language in order.
    """
    return (documents.withColumn("_language", language_of(model, F.col("text")))
            .withColumn("lang_pred", F.col("_language.lang_pred")).withColumn("score", F.col("_language.score")).drop("_language"))
