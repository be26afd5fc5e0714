"""Classify URLs by logistic regression on hashed character n-grams, with rule-based overrides.

Training uses Spark ML's logistic regression. Inference is a single projection of built-in functions
with the weights as a fixed-size literal, so it needs neither a Python UDF nor a shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from afterbell.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_URL_PARTS = ("host", "path")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for the hash buckets of the host and path n-grams."""

    intercept: float
    host_weights: Sequence[float]
    path_weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        margin = (
            self.intercept
            + _linear_score(host, self.host_weights)
            + _linear_score(path, self.path_weights)
        )
        return 1 / (1 + exp(-margin))


def fit_url_model(
    labelled: DataFrame,
    num_buckets: int = 1 << 14,
    max_examples: int = 100_000,
    reg_param: float = 1e-4,
    max_iter: int = 30,
) -> UrlModel:
    """Train a model on ``url`` and ``label``, which is 1 for a URL to block and 0 for one to allow.

    At most ``max_examples`` distinct rows are used, sampled by hash. Rows with a null in either
    column are ignored. If either class is missing, the model predicts the smoothed fraction of
    blocked examples for every URL, or 0.5 if there are no examples.
    """
    distinct_rows = (
        labelled.select("url", col("label").cast("double")).dropna().distinct()
    )
    sample = distinct_rows.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    examples = materialize(with_host_and_path(sample))
    num_examples, num_blocked = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_blocked in (0, num_examples):
        return UrlModel(
            math.log((num_blocked + 1) / (num_examples - num_blocked + 1)), [0.0], [0.0]
        )
    for part in _URL_PARTS:
        tf_col = f"{part}_seen"
        normalised_col = f"{part}_unit"
        hashing_tf = HashingTF(
            inputCol=part, outputCol=tf_col, numFeatures=num_buckets, binary=True
        )
        examples = hashing_tf.transform(
            examples.withColumn(part, _hash_ngrams(col(part)))
        )
        examples = Normalizer(inputCol=tf_col, outputCol=normalised_col).transform(
            examples
        )
    assembler = VectorAssembler(
        inputCols=[f"{part}_unit" for part in _URL_PARTS], outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, standardization=False
    )
    model = estimator.fit(assembler.transform(examples))
    weights = model.coefficients.toArray().tolist()
    return UrlModel(model.intercept, weights[:num_buckets], weights[num_buckets:])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule applies, with block rules taking precedence on ties. If none matches,
    ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``. A null URL, or
    one without ``://``, has an empty host and path and is classified by the model. Rows are scored
    independently, URLs are not truncated, and existing columns of the same names are overwritten.
    """
    host, path = col("host"), col("path")
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        matched_rule = matched_rule.when(
            host_matches & path.startswith(rule.path), struct(*fields)
        )
    scored = with_host_and_path(pages).withColumn(
        "block_probability", model.block_probability(host, path)
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], model_verdict),
        }
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ``host`` of ``url``, with A-Z lower-cased, and its ``path`` up to ``?`` or ``#``."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lowercase_host, "path": path})


def _hash_ngrams(text: Column) -> Column:
    """Add boundary markers to a text and hash its overlapping n-grams, in linear time."""
    padded = concat(lit("^"), text, lit("$"))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in _NGRAM_LENGTHS
    )
    return transform(concat(*ngrams), lambda ngram: F.hash(ngram))


def _linear_score(text: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of ``weights`` with the unit vector of a text's hash buckets."""
    # Spark constant-folds this into one array literal; passing each weight separately takes seconds.
    weights_csv = lit(",".join(f"{weight:.6g}" for weight in weights))
    weight_array = split(weights_csv, ",").cast("array<double>")
    # This matches HashingTF's bucket assignment for integer terms.
    buckets = transform(
        _hash_ngrams(text), lambda ngram: pmod(F.hash(ngram), lit(len(weights)))
    )
    return aggregate(
        array_distinct(buckets),
        struct(lit(0.0).alias("total"), lit(0).alias("seen")),
        lambda acc, bucket: struct(
            (acc["total"] + weight_array[bucket]).alias("total"),
            (acc["seen"] + 1).alias("seen"),
        ),
        lambda acc: acc["total"] / sqrt(greatest(acc["seen"], lit(1))),
    )
