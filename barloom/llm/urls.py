"""Allow or block URLs using a short rule list, falling back to logistic regression when no rule matches.

Parsing, features, gradients and scores use built-in DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    bounded_sample,
    large_literal,
    bind_once,
    save,
    expand_struct,
)
from barloom.llm.optimize import minimize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule, or null. Ties prefer the longer host, then ``block``."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    lookup = large_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def find_first_match(url: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            return url["host"].endswith(F.concat(F.lit("."), rule["host"])) & url[
                "path"
            ].startswith(rule["path"])

        return F.get(F.filter(lookup, matches_url), 0)

    return bind_once(
        F.struct(F.concat(F.lit("."), host).alias("host"), path.alias("path")),
        find_first_match,
    )


@dataclass(frozen=True)
class HashingSettings:
    """Character n-gram lengths and bucket count for feature hashing. Host and path are hashed separately."""

    lengths: tuple[int, ...] = (3, 4, 5)
    n_buckets: int = 1 << 15

    def buckets(self, host: Column, path: Column) -> Column:
        return F.concat(self._buckets("host", host), self._buckets("path", path))

    def _buckets(self, namespace: str, text: Column) -> Column:
        def hash_ngrams(chars: Column, length: int) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(chars) - length + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.pmod(
                    F.hash(F.lit(namespace), F.slice(chars, start, length)),
                    self.n_buckets,
                ),
            )

        padded_chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        return bind_once(
            padded_chars,
            lambda chars: F.concat(
                *(hash_ngrams(chars, length) for length in self.lengths)
            ),
        )


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket, followed by the intercept. Each of a URL's n n-grams is scaled by 1 / sqrt(n)."""

    hashing: HashingSettings
    weights: Sequence[float]

    def margin(self, buckets: Column) -> Column:
        weights = large_literal(list(self.weights), "array<double>")

        def scaled_sum(indices: Column) -> Column:
            return F.aggregate(
                indices, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            ) / F.sqrt(F.size(indices))

        return bind_once(buckets, scaled_sum) + self.weights[-1]


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for pages that match a rule, as training data for generalizing the rules."""
    rule = _match_longest_rule(
        extract_host(F.col("url")), extract_path(F.col("url")), rules
    )
    return pages.select("url", (rule["verdict"] == "block").alias("blocked")).dropna()


def train_url_model(
    labelled_df: DataFrame,
    hashing: HashingSettings = HashingSettings(),
    max_rows: int = 5_000,
    l2_penalty: float = 1.0,
    max_evaluations: int = 15,
) -> UrlModel:
    """Fit a logistic regression of ``blocked`` on ``url``, using at most ``max_rows`` distinct labelled rows.

    Each objective evaluation runs one aggregation, which returns the gradient as at most one row per bucket.
    Rows with nulls are dropped, and a URL with conflicting labels counts towards both classes. A model trained
    on no rows predicts 0.5 for every URL.
    """
    distinct_df = save(
        labelled_df.select("url", F.col("blocked").cast("int")).dropna().distinct()
    )
    buckets = hashing.buckets(extract_host(F.col("url")), extract_path(F.col("url")))
    train_df = save(
        bounded_sample(distinct_df, max_rows).select(
            "blocked", buckets.alias("buckets")
        )
    )
    intercept_idx = hashing.n_buckets
    loss_idx = hashing.n_buckets + 1
    margin = F.col("margin")
    error = _sigmoid(F.col("margin")) - F.col("blocked")
    log_loss = (
        F.log1p(F.exp(-F.abs(margin)))
        + F.greatest(margin, F.lit(0.0))
        - margin * F.col("blocked")
    )

    def make_term(index: Column, value: Column) -> Column:
        return F.struct(index.alias("place"), value.alias("value"))

    terms = F.concat(
        bind_once(
            error / F.sqrt(F.size("buckets")),
            lambda grad: F.transform("buckets", lambda i: make_term(i, grad)),
        ),
        F.array(
            make_term(F.lit(intercept_idx), error), make_term(F.lit(loss_idx), log_loss)
        ),
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scored_df = train_df.withColumn(
            "margin", UrlModel(hashing, weights.tolist()).margin(F.col("buckets"))
        )
        sums = np.zeros(loss_idx + 1)
        for index, value in (
            scored_df.select(F.inline(terms)).groupBy("place").sum("value").collect()
        ):
            sums[index] = value
        return (
            sums[loss_idx] + l2_penalty * (weights @ weights) / 2,
            sums[:loss_idx] + l2_penalty * weights,
        )

    return UrlModel(
        hashing,
        minimize(objective, np.zeros(intercept_idx + 1), max_evaluations).tolist(),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The longest matching rule sets the verdict, and ``rule`` holds its host and path. If none matches, ``rule`` is
    null and the URL is blocked only if its probability is strictly above the threshold. A null URL, or one without
    ``://``, has an empty host and path and falls back to the model. URLs are never truncated. Duplicate rows are
    each classified, empty input returns no rows, and existing columns with the same name as an output column are
    overwritten.
    """
    host, path = F.col("host"), F.col("path")

    def resolve_verdict(row: Column) -> Column:
        rule = row["rule"]
        probability = row["probability"]
        return F.struct(
            F.concat(rule["host"], rule["path"]).alias("rule"),
            probability.alias("block_probability"),
            F.coalesce(
                rule["verdict"],
                F.when(probability > threshold, "block").otherwise("allow"),
            ).alias("verdict"),
        )

    probability = _sigmoid(model.margin(model.hashing.buckets(host, path)))
    rule_and_score = F.struct(
        _match_longest_rule(host, path, rules).alias("rule"),
        probability.alias("probability"),
    )
    parsed_df = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return expand_struct(
        parsed_df, F.explode(F.transform(F.array(rule_and_score), resolve_verdict))
    )
