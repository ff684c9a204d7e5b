"""Find secrets such as access tokens in documents and remove false alarms.

Every long string with a digit is a candidate, and so is every value assigned to a name that stands for a credential. A random forest trained on labelled findings
judges it by its length, its changes between kinds of characters, how much of it dictionary words
cover, the path it comes from and the words around it. Results name candidates by a
hash, never by their text.

Where nobody has labelled findings, ``labels`` takes them from the way values are assigned. The forest never
sees that way, only the value, the path and the other words nearby. So it finds tokens that
somebody wrote into plain prose, and drops a password's placeholder.

All work is done with column expressions and Spark ML; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import labelled_sample, stored

_CREDENTIAL_WORDS = r"(?i:token|secret|passw|passwd|credential|api.?key|auth(?!ors?\b)|bearer|private.?key)"
#: A name that stands for a credential, and the sign that assigns a value to it.
_CREDENTIAL = (r"(?<![\w.+/=-])[\w.+/=-]{0,100}?" + _CREDENTIAL_WORDS + r"[\w.-]{0,100}+[\\\"'\]]{0,3}\s*+(?:=>|[:=]=?)")
_SCHEME = r"(?:(?i:bearer|basic|token)[ \t]+)?"
#: Values in quotes, in escaped quotes, and without quotes up to a blank or the next setting.
_VALUES = "|".join([
    r"\s*+\"" + _SCHEME + r"(?:[^\"\\\r\n]|\\.)++(?=\")",
    r"\s*+'" + _SCHEME + r"(?:[^'\\\r\n]|\\.)++(?=')",
    r"\s*+\\[\"']" + _SCHEME + r"[^\"'\\\r\n]++(?=\\[\"'])",
    r"[ \t]*+[\"']?" + _SCHEME + r"(?:(?![&;,](?:\s|$|[\w.-]{1,100}=))[^\s\"'<>])++",
])
_LONG = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}"
_CANDIDATE = f"{_CREDENTIAL}(?:{_VALUES})|{_LONG}"
_OPENING = r"\s*+\\?[\"']?" + _SCHEME
#: What stands before the value in a match: a credential's name, or another name whose value has eight or more characters.
_NAME = f"^(?:{_CREDENTIAL}{_OPENING}" + r"(?=\S)|[A-Za-z_+/-][A-Za-z0-9_+/-]*=(?=[^=].{7}))"
#: Values that only point to a secret or stand for none: variables, templates, calls and empty literals.
_REFERENCE = r"^(?:\$[A-Z_][A-Z0-9_]*|\$?\{.*\}|\$\(.*|[A-Za-z_][\w.]*\(.*|(?i:none|null|nil|true|false|undefined)[,;)]*)$"
#: A name at the end of a text, with the sign that assigns the following value to it.
_ASSIGNMENT = r"[\w.+/-]*+[\\\"'\]]{0,3}\s*+(?:=>|[:=]=?)" + _OPENING + "$"
_CONTEXT = 48
_CASE_SWITCHES = r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
_DIGIT_SWITCHES = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
_SIGN_SWITCHES = r"(?<=[A-Za-z0-9])(?=[^A-Za-z0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
_EXAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|demo|doc)"
#: What the forest learns from, beside the words around a candidate.
FEATURES = ["length", "case_switches", "digit_switches", "sign_switches", "digits", "variety", "coverage", "example_path"]
#: Words around a candidate share this many columns by hash.
_WORD_COLUMNS = 16


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """(doc_id, path, nth, candidate, before, after): every candidate with the text around it.

    Of NAME=value only the value is the candidate; the name belongs to the text before it.
    """
    split = docs.select("doc_id", F.col(path_col).alias("path"), F.regexp_extract_all("text", F.lit(_CANDIDATE), F.lit(0)).alias("found"),
                        F.split("text", _CANDIDATE).alias("between")).where("size(found) > 0")
    name = F.regexp_extract("match", _NAME, 0)
    before = F.concat(F.coalesce(F.get("found", F.col("nth") - 1), F.lit("")), F.get("between", F.col("nth")), name)
    return (split.select("doc_id", "path", "found", "between", F.posexplode("found").alias("nth", "match"))
            .select("doc_id", "path", "nth", F.substr("match", F.length(name) + 1).alias("candidate"),
                    F.right(before, F.greatest(F.lit(_CONTEXT), F.length(name))).alias("before"),
                    F.left(F.get("between", F.col("nth") + 1), F.lit(_CONTEXT)).alias("after")))


def dictionary(docs: DataFrame, share: float = 2.0**-14) -> DataFrame:
    """Words of three or more letters that make up at least ``share`` of all such words; there can only be ``1 / share``."""
    counts = stored(docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) > 2")
                    .groupBy("word").count(), "secret_scan")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    return counts.where(F.col("count") >= total * share).select("word")


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the columns named in ``FEATURES``, the words ``nearby``, and the signs that ``labels`` reads.

    ``words`` is a dictionary of bounded size. A name that the candidate is assigned to is no word nearby.
    """
    c, length = F.col("candidate"), F.length("candidate")
    parts = (found.select("candidate").distinct()
             .select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit(r"[a-z]{3,}"), F.lit(0))).alias("word"))
             .join(F.broadcast(words), "word")
             .groupBy("candidate").agg(F.sum(F.length("word")).alias("covered")))
    return (found.join(parts, "candidate", "left")
            .withColumn("length", length.cast("double"))
            .withColumn("case_switches", F.regexp_count(c, F.lit(_CASE_SWITCHES)) / length)
            .withColumn("digit_switches", F.regexp_count(c, F.lit(_DIGIT_SWITCHES)) / length)
            .withColumn("sign_switches", F.regexp_count(c, F.lit(_SIGN_SWITCHES)) / length)
            .withColumn("digits", F.regexp_count(c, F.lit("[0-9]")) / length)
            .withColumn("variety", F.size(F.array_distinct(F.split(c, ""))) / length)
            .withColumn("coverage", F.coalesce(F.col("covered") / length, F.lit(0.0)))
            .withColumn("example_path", F.coalesce(F.col("path").rlike(_EXAMPLE_PATHS), F.lit(False)).cast("double"))
            .withColumn("nearby", F.regexp_extract_all(F.lower(F.concat(F.regexp_replace("before", _ASSIGNMENT, " "), F.lit(" "), "after")),
                                                       F.lit(r"\p{L}{3,}"), F.lit(0)))
            .withColumn("assigned", F.col("before").rlike(f"(?:=>|[:=]){_OPENING}$").cast("double"))
            .withColumn("quoted", (F.col("before").rlike(r"[\"']" + _SCHEME + "$") & F.col("after").rlike(r"^\\?[\"']")).cast("double"))
            .withColumn("credential_word", F.col("before").rlike(_CREDENTIAL_WORDS).cast("double"))
            .withColumn("reference", c.rlike(_REFERENCE).cast("double"))
            .drop("covered"))


def labels() -> Column:
    """Labels for findings with ``features``, by how they are assigned: 1 secret, 0 false alarm, NULL unknown.

    A value assigned to a name that stands for a credential is a secret if it is quoted or a long string with a digit. A bare
    string is a false alarm, and so is a mere reference to a value, such as a variable. Other values may be plain words.
    """
    signs = F.col("assigned") + F.col("quoted") + F.col("credential_word")
    named = F.col("before").rlike(f"{_CREDENTIAL}{_OPENING}$") & F.col("candidate").rlike(f"^{_LONG}$")
    return F.when((signs == 0) | (F.col("reference") == 1), 0).when((signs == 3) | named, 1)


def _assembled(rows: DataFrame, nearby: bool) -> DataFrame:
    hashed = HashingTF(inputCol="nearby", outputCol="_nearby", numFeatures=_WORD_COLUMNS, binary=True).transform(rows)
    return VectorAssembler(inputCols=[*FEATURES, "_nearby"] if nearby else FEATURES, outputCol="_vector").transform(hashed)


def _scored(rows: DataFrame, model: RandomForestClassificationModel, nearby: bool) -> DataFrame:
    return model.transform(_assembled(rows, nearby)).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))


def train(findings: DataFrame, per_label: int = 5000, nearby: bool = True, smallest_leaf: float = 0.0) -> RandomForestClassificationModel | None:
    """A random forest from findings with ``features``, doc_id and ``secret`` (0 or 1).

    About ``per_label`` findings of each label are used. None if there are not both labels.
    Without ``nearby`` the forest does not see the words around a candidate. ``smallest_leaf`` is the
    share of the findings that a leaf must hold, so that the forest cannot learn small groups by heart.
    """
    known = findings.where("secret in (0, 1)")
    if known.select("secret").distinct().count() < 2:
        return None
    sample = _assembled(labelled_sample(known, "secret", "doc_id", per_label), nearby)
    return RandomForestClassifier(featuresCol="_vector", labelCol="secret", numTrees=40, maxDepth=6, featureSubsetStrategy="onethird",
                                  minWeightFractionPerNode=smallest_leaf, seed=7).fit(sample)


def without_doubtful_labels(findings: DataFrame) -> DataFrame:
    """Leave out findings whose ``secret`` label three in four findings with a similar value contradict.

    ``labels`` takes a token in plain prose for a false alarm and a placeholder in quotes for a secret. Such
    findings would teach the forest to tell them by the words around them.
    """
    model = train(findings, nearby=False, smallest_leaf=0.1)
    if model is None:
        return findings
    return _scored(findings, model, nearby=False).where("abs(secret - score) <= 0.75").select(findings.columns)


def judge(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """(doc_id, nth, candidate_sha256, length, score, secret) of every candidate.

    Without a model every candidate scores 1: a scanner must not hide what it cannot judge.
    """
    if model is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        scored = _scored(found, model, nearby=True)
    return scored.select("doc_id", "nth", F.sha2(F.col("candidate").cast("binary"), 256).alias("candidate_sha256"),
                         F.col("length").cast("int").alias("length"), "score", (F.col("score") >= 0.5).alias("secret"))
