"""URL classification by explicit rules, falling back to a character n-gram model.

Classification is a single projection of column expressions, with no shuffle and no Python UDFs.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.sources.workspace import materialize, scratch_folder

ALLOW = "allow"
BLOCK = "block"

NGRAM_SIZES = (3, 4, 5)
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether this rule matches the given host and path."""
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the presence of hashed character n-grams in the host and path."""

    intercept: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        # Catalyst folds this into one array constant; a literal per weight would be far slower.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        bucket_ids = _ngram_buckets(host, path, len(self.weights))
        logit = F.aggregate(
            bucket_ids,
            F.lit(self.intercept),
            lambda acc, idx: acc + F.get(weights, idx),
        )
        return (1 + F.tanh(logit / 2)) / 2


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to the first one given. If no rule
    matches, ``rule`` is null and the URL is blocked at a probability of 0.5 or higher. A URL that
    is null or lacks ``://`` has an empty host and path, and falls back to the model. Rows are
    classified independently, and existing columns with the output names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_names = [F.when(rule.fits(host, path), str(rule)) for rule in sorted_rules]
    rule_verdicts = [
        F.when(F.col("rule") == str(rule), rule.verdict) for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def fit_url_model(
    labelled_urls: DataFrame,
    buckets: int = 1 << 15,
    l2: float = 1e-3,
    max_rows: int = 50_000,
) -> UrlModel:
    """Train a Spark ML logistic regression on rows of ``url`` and boolean ``blocked``.

    Rows with null labels are dropped, and at most ``max_rows`` rows are sampled by hash. Unless the
    sample contains both classes, training is skipped and the model allows everything.
    """
    sample = (
        labelled_urls.dropna(subset="blocked")
        .orderBy(F.xxhash64("url"), "blocked")
        .limit(max_rows)
    )
    examples = sample.select(
        _ngram_buckets(extract_host("url"), extract_path("url"), buckets)
        .cast("array<string>")
        .alias("buckets"),
        F.col("blocked").cast("double").alias("label"),
    )
    weights = [0.0] * buckets
    with scratch_folder(labelled_urls.sparkSession) as scratch_dir:
        examples = materialize(examples, "examples", scratch_dir)
        if examples.filter("size(buckets) > 0").select("label").distinct().count() < 2:
            return UrlModel(-math.inf, weights)
        vectorizer = CountVectorizer(
            inputCol="buckets", outputCol="features", vocabSize=buckets
        )
        vectorizer = vectorizer.fit(examples)
        regression = LogisticRegression(
            regParam=l2, standardization=False, maxIter=_MAX_ITERATIONS
        )
        model = regression.fit(vectorizer.transform(examples))
    for bucket, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = round(weight, 4)
    return UrlModel(round(model.intercept, 4), weights)


def _ngram_buckets(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of all host and path n-grams, salted by field name."""

    def hash_ngrams(field: str, text: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(field), ngram), buckets)
        )

    fields = {"host": host, "path": path}
    bucket_arrays = [
        hash_ngrams(field, text, n)
        for field, text in fields.items()
        for n in NGRAM_SIZES
    ]
    return F.array_distinct(F.concat(*bucket_arrays))
