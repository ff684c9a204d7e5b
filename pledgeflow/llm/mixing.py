"""Mix a corpus to target weights by soft membership in domains.

A classifier trained on labelled documents gives every document a probability for each
domain. Each document then gets a rate, the expected number of times it is used, so that the
expected tokens of the domains match the targets. The rates solve a nonnegative least-squares
problem by projected gradient; every step needs only one sum per domain from the cluster.

All work is done with column expressions and Spark ML; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.common import ASCII_BLANKS, labelled_sample, stored, unit_hash

_FEATURES = 1 << 12
#: Steps between two looks at whether the targets can be met.
_PATIENCE = 5
_WORDS, _COUNTS, _CLASS = "_mix_words", "_mix_counts", "_mix_class"


def _words(text: Column | str) -> Column:
    return F.split(F.btrim(F.lower(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))), F.lit(ASCII_BLANKS)), r"\s+")


def train_domains(labelled: DataFrame, domain_col: str, per_domain: int = 1500) -> PipelineModel | None:
    """A naive Bayes classifier of domains from about ``per_domain`` documents of each.

    ``labelled`` has doc_id, text and the domain column; rows without one of them are left out.
    None if no row is left.
    """
    known = (labelled.select("doc_id", "text", F.col(domain_col).alias("_mix_domain"))
             .where("doc_id is not null and text is not null and _mix_domain is not null"))
    if known.isEmpty():
        return None
    sample = labelled_sample(known, "_mix_domain", "doc_id", per_domain).withColumn(_WORDS, _words("text"))
    return Pipeline(stages=[
        StringIndexer(inputCol="_mix_domain", outputCol=_CLASS, stringOrderType="alphabetAsc"),
        HashingTF(inputCol=_WORDS, outputCol=_COUNTS, numFeatures=_FEATURES),
        NaiveBayes(featuresCol=_COUNTS, labelCol=_CLASS, weightCol="weight", probabilityCol="_mix_p", predictionCol="_mix_best", rawPredictionCol="_mix_raw"),
    ]).fit(sample)


class Mixture:
    """Domain probabilities and fitted rates, to be applied to documents.

    Without a classifier there are no domains, and every document keeps the rate 1.
    """

    def __init__(self, classifier: PipelineModel | None):
        self.domains: list[str] = []
        self.stages: list[Model] = []
        if classifier is not None:
            indexer, *self.stages = classifier.stages
            self.domains = list(indexer.labels)
        self.steps: list[list[float]] = []
        self.least = 1.0
        self.targets: dict[str, float] = {}
        self.expected: dict[str, float] = {}
        self.fitted: DataFrame | None = None

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs`` with ``_mix_tokens`` (its words) and ``_mix_domains`` (a probability for each domain)."""
        out = docs.withColumn(_WORDS, _words("text"))
        for stage in self.stages:
            out = stage.transform(out)
        tokens = F.when(F.get(_WORDS, F.lit(0)) == "", 0).otherwise(F.size(_WORDS)).cast("double")
        domains = vector_to_array("_mix_p") if self.stages else F.array().cast("array<double>")
        return (out.withColumn("_mix_tokens", tokens).withColumn("_mix_domains", domains)
                .drop(_WORDS, _COUNTS, "_mix_raw", "_mix_p", "_mix_best"))

    def rate(self) -> Column:
        """The document's rate: every step so far, each kept at ``least`` or above."""
        if not self.steps:
            return F.lit(1.0)
        steps = F.array(*(F.array(*map(F.lit, step)) for step in self.steps))
        pull = lambda step: F.aggregate(F.zip_with(step, "_mix_domains", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        return F.aggregate(steps, F.lit(1.0), lambda r, step: F.greatest(F.lit(self.least), r - pull(step)))

    def _tokens(self, rows: DataFrame) -> list[float]:
        """Expected tokens of each domain at the current rates."""
        used = rows.select((F.col("_mix_tokens") * self.rate()).alias("used"), "_mix_domains")
        sums = used.agg(*(F.sum(F.col("used") * F.get("_mix_domains", F.lit(k))) for k in range(len(self.domains)))).first()
        return [float(x or 0.0) for x in sums]

    def fit(self, docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7,
            tolerance: float = 1e-3, most_steps: int = 60) -> "Mixture":
        """Find the rates at which the domains' tokens have the given weights.

        Without ``weights`` each domain gets its share of the tokens to the power of ``smoothing``, which
        lifts small domains. No rate falls below 1, so documents are repeated and never dropped, unless a domain
        has the weight 0. The total starts as the least at which no domain has to shrink. Where domains overlap, it is
        raised while one of them has more tokens than its target. Steps end when all domains are within
        ``tolerance`` of the total, or after ``most_steps``. Without domains or tokens all rates stay 1.
        """
        rows = self.fitted = stored(self._scored(docs), "mixing")
        if not self.domains:
            return self
        there = self._tokens(rows)
        if not sum(there):
            return self
        share = [x / sum(there) for x in there]
        wanted = [weights.get(d, 0.0) for d in self.domains] if weights else [x**smoothing for x in share]
        if not sum(wanted):
            raise ValueError("no target weight names a domain of the labelled documents")
        wanted = [x / sum(wanted) for x in wanted]
        total = max(t / w for t, w in zip(there, wanted) if w > 0)
        targets = [w * total for w in wanted]
        self.least = 1.0 if all(w > 0 for t, w in zip(there, wanted) if t) else 0.0
        now = there
        while max(abs(a - b) for a, b in zip(now, targets)) > tolerance * total and len(self.steps) < most_steps:
            if self.least and len(self.steps) % _PATIENCE == _PATIENCE - 1:
                total = max(total, *(x / w for x, w in zip(now, wanted) if w > 0))
                targets = [w * total for w in wanted]
            # Measured in tokens per domain, the problem's curvature is 1 at most, so a full step is safe.
            self.steps.append([(a - b) / t if t else 0.0 for a, b, t in zip(now, targets, there)])
            now = self._tokens(rows)
        self.targets, self.expected = dict(zip(self.domains, targets)), dict(zip(self.domains, now))
        return self

    def _scored(self, docs: DataFrame) -> DataFrame:
        return self.posteriors(docs.select("doc_id", "text")).select("doc_id", "_mix_tokens", "_mix_domains")

    def rates(self, docs: DataFrame | None = None) -> DataFrame:
        """(doc_id, n_tokens, domain, rate, copies) of every document.

        Without ``docs`` these are the documents of the last fit, which are not classified again.
        ``copies`` rounds the rate up or down by a hash of the id, so that its mean is the rate. NULL and blank
        texts have no tokens and the rate of their likeliest domains; ``domain`` is NULL if there are no domains.
        """
        best = F.array_position("_mix_domains", F.array_max("_mix_domains"))
        names = F.array(*map(F.lit, self.domains)).cast("array<string>")
        scored = self.fitted if docs is None else self._scored(docs)
        if scored is None:
            raise ValueError("name the documents or fit the mixture first")
        return (scored.withColumn("rate", self.rate())
                .select("doc_id", F.col("_mix_tokens").cast("bigint").alias("n_tokens"), F.get(names, best.cast("int") - 1).alias("domain"),
                        "rate", _copies(F.col("rate")).alias("copies")))

    def apply(self, docs: DataFrame) -> DataFrame:
        """The documents, each as often as its rate says."""
        return (self.posteriors(docs).withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), _copies(self.rate()))))
                .select(*docs.columns))


def _copies(rate: Column) -> Column:
    return F.floor(rate + unit_hash("doc_id", seed=6)).cast("int")
