"""Secrets in texts, with false findings removed by a random forest.

A pattern finds long codes, and whatever is quoted or assigned after a word for a secret. The forest judges each by its length, the changes between kinds of
characters, how much of it is dictionary words, the path of the text, and the words around it.
It learns from findings that someone has labelled. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import let

#: A name with a word for a secret in it, and what leads from there to its value: a type, a sign of assignment, a scheme, a quote.
NAME = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{0,60}?(?i:token|secret|passw|pwd|passphrase|credential|auth(?!or(?!i))|bearer|(?:api|private|access)[ _-]?key))"
        r"(?:(?i:api|private|access) )?[A-Za-z0-9_-]++[\"'`\])]{0,3}+")
ASSIGNED = NAME + r"(?:\s{0,9}+(?::\s{0,9}[A-Za-z]{1,20}\s{0,9}(?==))?(?::=|=>|==?|:)\s{0,9}+(?:(?i:bearer|basic|token)\s{1,9}+)?|\s{1,9}+(?=[\"'`]))[\"'`]?+"
#: A value up to the quote that closes it, past escaped ones; without quotes, up to a space, without closing punctuation.
VALUE = "(?:" + "|".join(rf"(?<={q})[^{q}\n]++(?:(?<=\\){q}[^{q}\n]++){{0,20}}+" for q in "\"'`") + r"|(?<![\"'`])[^\s\"'`]\S*(?<![,;.)\]}\"'`]))"
#: A run of at least 16 code characters with a digit in it.
CODE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
CANDIDATE = f"{ASSIGNED}{VALUE}|{CODE}"
#: Words that speak for a secret or against it when they stand near it.
SECRET_WORDS = ["token", "secret", "password", "passwd", "pwd", "credential", "auth", "bearer", "api_key", "apikey", "api key", "private key", "access key"]
HARMLESS_WORDS = ["sha1", "sha256", "md5", "checksum", "digest", "commit", "revision", "uuid", "version", "example", "sample", "build", "file", "href", "src", "etag"]
HARMLESS_PATHS = ["test", "example", "sample", "fixture", "mock", "docs", "lock"]
#: Words that codes made up by people contain.
DICTIONARY = ["your", "key", "api", "token", "secret", "password", "example", "test", "sample", "demo", "main", "file", "name", "version", "static",
              "image", "index", "release", "bundle", "data", "user", "here", "change", "insert", "default", "value", "page", "item", "report",
              "none", "null", "true", "false", "required", "string", "config", "environ", "getenv", "get", "self", "this", "input", "must", "invalid", "enter", "forgot", "new", "the", "and"]
BEFORE_CHARS, AFTER_CHARS = 40, 20
FEATURES = ["length", "digits", "letters_mixed", "changes", "distinct", "dictionary", "secret_before", "harmless_before", "harmless_after", "harmless_path", "assigned",
            "symbols", "spaces", "vowels", "reference"]


def candidates(documents: DataFrame, path: Column) -> DataFrame:
    """Codes and assigned values in each row's text: the row's other columns, start and end (exclusive), code, before, after and path.

    Null and empty texts have none; a text may have any number.
    """
    found = documents.withColumn("_rest", F.split("text", CANDIDATE, -1)).withColumn("_codes", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    name = F.regexp_extract("_match", f"^({ASSIGNED}){VALUE}$", 1)
    lengths = lambda parts, n: F.aggregate(F.slice(parts, 1, n), F.lit(0), lambda total, x: total + F.length(x))
    rows = found.where(F.size("_codes") > 0).select(
        *[c for c in documents.columns if c not in ("text", "start", "end", "code", "before", "after", "path")], path.alias("path"), "_rest", "_codes", F.posexplode("_codes").alias("_i", "_match")).withColumn("_name", name)
    return rows.select("*", F.expr("substring(_match, length(_name) + 1)").alias("code"),
                       (lengths(F.col("_rest"), F.col("_i") + 1) + lengths(F.col("_codes"), F.col("_i")) + F.length("_name")).cast("long").alias("start"),
                       F.substring(F.concat(F.get("_rest", "_i"), "_name"), -BEFORE_CHARS, BEFORE_CHARS).alias("before"),
                       F.substring(F.get("_rest", F.col("_i") + 1), 1, AFTER_CHARS).alias("after")
                       ).withColumn("end", F.col("start") + F.length("code")).drop("_rest", "_codes", "_i", "_match", "_name")


def _with_features(found: DataFrame) -> DataFrame:
    has = lambda column, words: F.coalesce(F.lower(column).rlike("|".join(words)), F.lit(False)).cast("double")
    code, n = F.col("code"), F.length("code").cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(code, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    words = F.regexp_replace(F.lower(code), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    columns = {
        "length": n, "digits": F.regexp_count(code, F.lit("[0-9]")) / n,
        "letters_mixed": (code.rlike("[a-z]") & code.rlike("[A-Z]")).cast("double"),
        "changes": F.length(kinds) / n, "distinct": let(F.split(code, ""), lambda c: F.size(F.array_distinct(c))) / F.least(n, F.lit(40.0)),
        "dictionary": 1 - F.length(words) / n, "secret_before": has("before", SECRET_WORDS), "harmless_before": has("before", HARMLESS_WORDS),
        "harmless_after": has("after", HARMLESS_WORDS), "harmless_path": has("path", HARMLESS_PATHS),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "symbols": F.regexp_count(code, F.lit("[^A-Za-z0-9\\s]")) / n, "spaces": F.regexp_count(code, F.lit("\\s")) / n,
        "vowels": F.regexp_count(code, F.lit("[aeiouAEIOU]")) / n,
        "reference": code.rlike(r"^[$%]?[{(<\[]|[A-Za-z_]\w*[.(\[][A-Za-z_\"')]|^(.)\1*$").cast("double"),
    }
    return found.withColumns({f"_{k}": v.cast("double") for k, v in columns.items()})


def train(labelled: DataFrame, trees: int = 30, depth: int = 6, seed: int = 7) -> PipelineModel | float:
    """A forest fitted to `labelled` candidates, whose `secret` is 1 for true findings and 0 for false ones.

    Rows with a null label are left out, and repeated rows count each. If all labels are equal there is nothing
    to tell apart, and that label is the score of every candidate; without any, no finding is held to be false.
    """
    labelled = labelled.where(F.col("secret").isNotNull())
    labels = [r[0] for r in labelled.select("secret").distinct().collect()]
    if len(labels) < 2:
        return float(min(labels, default=1))
    inputs = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="secret", predictionCol="_class", probabilityCol="_probability",
                                    rawPredictionCol="_votes", numTrees=trees, maxDepth=depth, seed=seed)
    rows = inputs.transform(_with_features(labelled.withColumn("secret", F.col("secret").cast("double"))))
    return PipelineModel([inputs, forest.fit(rows)])


def judge(found: DataFrame, model: PipelineModel | float, threshold: float = 0.5) -> DataFrame:
    """`found` (from `candidates`) with `score`, the forest's probability of a secret, and `is_secret`.

    Each row is judged by itself, so repeated rows get equal scores; an empty table stays empty.
    """
    if isinstance(model, float):
        return found.withColumn("score", F.lit(model)).withColumn("is_secret", F.col("score") >= threshold)
    scored = model.transform(_with_features(found)).withColumn("score", vector_to_array("_probability")[1])
    return scored.select(*[c for c in found.columns if c not in ("score", "is_secret")], "score", (F.col("score") >= threshold).alias("is_secret"))
