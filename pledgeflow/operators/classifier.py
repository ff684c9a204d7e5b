"""Predict at launch whether a campaign will succeed.

Features use only what is known when a campaign launches: its name, category,
subcategory, country, goal, launch time and deadline; never pledged, backers or
the outcome. Labels are 1 for successful and 0 for failed campaigns. The model is a
Spark ML pipeline (one-hot labels, hashed name tokens, scaled numeric features,
logistic regression), so fitting and scoring are distributed and the fitted
pipeline can be saved and reloaded.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.terms import duration_days, full_years, in_year, is_decided, is_successful, outcome

CATEGORICAL = ("category", "subcategory", "country")
NUMERIC = ("log_goal", "goal_missing", "days", "days_missing", "launch_month", "launch_hour",
           "launch_weekday", "name_length", "name_words", "name_missing")
NAME_BUCKETS = 1 << 12
TRAIN_YEARS = (2010, 2016)
SCORE_YEAR = 2017


def launch_features(df: DataFrame) -> DataFrame:
    """Add the launch-time feature columns; NULL inputs become a value plus a flag."""
    days = duration_days()
    name = F.coalesce(F.col("name"), F.lit(""))
    out = df
    for c in CATEGORICAL:
        out = out.withColumn(f"{c}_key", F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(none)")))
    return (out
            .withColumn("log_goal", F.coalesce(F.log1p(F.greatest(F.col("goal"), F.lit(0.0))), F.lit(0.0)))
            .withColumn("goal_missing", F.col("goal").isNull().cast("double"))
            .withColumn("days", F.coalesce(days.cast("double"), F.lit(0.0)))
            .withColumn("days_missing", days.isNull().cast("double"))
            .withColumn("launch_month", F.coalesce(F.month("launched").cast("double"), F.lit(0.0)))
            .withColumn("launch_hour", F.coalesce(F.hour("launched").cast("double"), F.lit(0.0)))
            .withColumn("launch_weekday", F.coalesce(F.dayofweek("launched").cast("double"), F.lit(0.0)))
            .withColumn("name_length", F.length(name).cast("double"))
            .withColumn("name_words", F.size(F.split(F.trim(name), r"\s+")).cast("double"))
            .withColumn("name_missing", F.col("name").isNull().cast("double"))
            .withColumn("name_text", F.lower(name)))


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(is_decided()).withColumn("label", is_successful().cast("double"))


def success_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    # One indexer over the three label columns counts their values in a single pass.
    indexer = StringIndexer(inputCols=[f"{c}_key" for c in CATEGORICAL],
                            outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="name_text", outputCol="name_tokens", pattern=r"[^\p{L}\p{N}]+")
    hashed = HashingTF(inputCol="name_tokens", outputCol="name_vec", numFeatures=NAME_BUCKETS)
    numeric = VectorAssembler(inputCols=list(NUMERIC), outputCol="numeric_raw")
    scaled = StandardScaler(inputCol="numeric_raw", outputCol="numeric_vec", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["numeric_vec", "name_vec"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, tokens, hashed, numeric, scaled, features, model])


def training_rows(df: DataFrame, years: tuple[int, int] = TRAIN_YEARS) -> DataFrame:
    first, last = years
    cond = in_year(first)
    for y in range(first + 1, last + 1):
        cond = cond | in_year(y)
    return launch_features(labelled(df.filter(cond)))


def scoring_rows(df: DataFrame, year: int = SCORE_YEAR) -> DataFrame:
    return launch_features(labelled(df.filter(in_year(year))))


def fit(df: DataFrame, years: tuple[int, int] = TRAIN_YEARS) -> PipelineModel | None:
    """The fitted model, or None if no campaign was decided in the training years."""
    rows = training_rows(df, years)
    return None if rows.isEmpty() else success_pipeline().fit(rows)


def with_chance(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Feature rows with ``p_success``; without a model every chance is 0.5."""
    if model is None:
        return rows.withColumn("p_success", F.lit(0.5))
    return model.transform(rows).withColumn("p_success", vector_to_array("probability")[1])


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """(id, launched, p_success) for feature rows."""
    return with_chance(model, rows).select("id", "launched", "p_success")


def accuracy_by_segment(model: PipelineModel | None, rows: DataFrame, segment: str = "category") -> DataFrame:
    """How often the model is right per segment, next to the share of the commoner outcome."""
    n, good = F.col("n"), F.col("n_successful")
    right = (F.col("p_success") >= 0.5) == (F.col("label") == 1.0)
    return (with_chance(model, rows).groupBy(segment)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("n_successful"), F.count_if(right).alias("n_correct"))
            .withColumns({"accuracy": F.col("n_correct") / n, "majority_share": F.greatest(good, n - good) / n})
            .orderBy(F.asc_nulls_first(segment)))


def success_factors(df: DataFrame) -> DataFrame:
    """The separate effect of category, country, goal and length on the odds of success.

    A logistic regression over decided campaigns of full years, with half the squared effects as its
    penalty. Each effect is an odds ratio with the others held equal: of a label against the most
    frequent one, of a tenfold goal, or of 30 more days. Labels are compared without case and surrounding
    blanks; their number must be small. There are no rows if one of the outcomes is missing.
    """
    known = full_years() & is_decided() & F.expr("goal > 0 and deadline >= launched and category is not null and country is not null")
    rows = df.filter(known).select(outcome("category").alias("category"), outcome("country").alias("country"), F.log10("goal").alias("goal"),
                                   (duration_days() / 30).alias("duration"), is_successful().cast("double").alias("label"))
    counts = rows.groupBy("category", "country", "label").agg(F.count(F.lit(1)).alias("n")).collect()  # bounded by the labels
    total = sum(r.n for r in counts)
    effects, inputs = [], []
    for factor in ("category", "country"):
        sizes = Counter()
        for r in counts:
            sizes[r[factor]] += r.n
        levels = sorted(sizes, key=lambda level: (-sizes[level], level))
        effects += [(factor, level, sizes[level]) for level in levels]
        inputs += [(F.col(factor) == level).cast("double") for level in levels[1:]]
    schema = "factor string, level string, n bigint, odds_ratio double"
    if len({r.label for r in counts}) < 2:
        return df.sparkSession.createDataFrame([], schema)
    features = rows.select("label", array_to_vector(F.array(*inputs, "goal", "duration")).alias("features"))
    fitted = LogisticRegression(regParam=1.0 / total, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-12).fit(features)
    sizes_of_effects = iter(fitted.coefficients)
    base = {effects[0][:2], next(e[:2] for e in effects if e[0] == "country")}
    found = [(*e, 1.0 if e[:2] in base else math.exp(next(sizes_of_effects))) for e in effects]
    found += [(factor, None, total, math.exp(next(sizes_of_effects))) for factor in ("goal", "duration")]
    return df.sparkSession.createDataFrame(found, schema)
