"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents from its marginals."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import words
from barloom.llm.chain import forward_backward
from barloom.llm.frames import bounded_sample, save, expand_struct
from barloom.llm.optimize import minimize, sigmoid

CLEAN, TOXIC = 0, 1

_NOT_ALPHANUMERIC = re.compile(r"\W+")
_STEM_LENGTHS = (4, 5, 6, 7)

# Number of top marginals used, along with the document length, to score a document.
_N_PEAKS = 3

# Log-potentials are clipped to +/- _MAX_LOG. Multiplying by _CERTAIN_POTENTIAL forces a token to be toxic.
_MAX_LOG = 25.0
_CERTAIN_POTENTIAL = np.exp(2.5 * _MAX_LOG)

_SPANS_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]
    )
)
_TAGGED_SCHEMA = (
    "evidence array<double>, spans array<struct<start:int,end:int,probability:double>>"
)


def extract_token_features(token: str) -> list[str]:
    """Return the normalized word and its prefix stems, so that variants of a toxic word also match."""
    word = (
        token if token.isalnum() else _NOT_ALPHANUMERIC.sub("", token) or token
    ).lower()
    return [
        word,
        *(word[:length] + "-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _potentials(log_potentials: np.ndarray | float) -> np.ndarray:
    return np.exp(np.clip(log_potentials, -_MAX_LOG, _MAX_LOG))


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights, plus the calibration weights that map a document's top marginals to its score.

    Until :func:`calibrate` has fitted the calibration weights, the score is the maximum marginal.
    """

    weights: Mapping[str, float]
    bias: float
    log_coupling: float
    calibration: Sequence[float] | None = None

    def _log_potentials(self, tokens: list[str]) -> list[float]:
        get_weight = self.weights.get
        return [
            sum(
                [get_weight(name, 0.0) for name in extract_token_features(token)],
                self.bias,
            )
            for token in tokens
        ]

    def _tagger(self) -> Callable[[pa.StringArray], pa.Array]:
        log_potentials = words.WordCache(self._log_potentials, pa.float64())

        def tag_batch(texts: pa.StringArray) -> pa.Array:
            tokens = words.extract_normalized_words(texts)
            potentials = np.insert(
                _potentials(log_potentials(tokens.values).to_numpy()),
                tokens.offsets[1:],
                0.0,
            )
            marginals = forward_backward(
                potentials, _potentials(self.log_coupling)
            ).marginals
            doc_offsets = tokens.offsets + np.arange(len(tokens.offsets))
            marginals_by_doc = [
                marginals[start : end - 1]
                for start, end in pairwise(doc_offsets.tolist())
            ]
            spans = [
                _find_toxic_spans(probs, text)
                for probs, text in zip(marginals_by_doc, texts, strict=True)
            ]
            doc_features = pa.array(
                list(map(_extract_document_features, marginals_by_doc)),
                pa.list_(pa.float64()),
            )
            return words.to_struct_array(
                evidence=doc_features, spans=pa.array(spans, _SPANS_TYPE)
            )

        return tag_batch

    def tagged(self) -> Column:
        return words.map_texts(self._tagger, _TAGGED_SCHEMA)

    def score(self, doc_features: Column) -> Column:
        if self.calibration is None:
            return doc_features[0]
        margin = sum(
            weight * doc_features[i] for i, weight in enumerate(self.calibration)
        )
        return F.when(doc_features[_N_PEAKS] > 0, 1 / (1 + F.exp(-margin))).otherwise(
            0.0
        )


def _extract_document_features(marginals: np.ndarray) -> list[float]:
    """Return the top marginals, the scaled log token count, and a constant 1 for the intercept."""
    top_marginals = np.sort(marginals)[: -_N_PEAKS - 1 : -1].tolist()
    return [
        *top_marginals,
        *[0.0] * (_N_PEAKS - len(top_marginals)),
        np.log1p(len(marginals)) / 10,
        1.0,
    ]


def _find_toxic_spans(
    marginals: np.ndarray, text: pa.StringScalar
) -> list[tuple[int, int, float]]:
    """Return the character offsets and maximum marginal of each run of tokens with marginals above 0.5."""
    is_toxic = marginals > 0.5
    if not is_toxic.any():
        return []
    word_spans = words.find_word_spans(text.as_py())
    toxic_runs = (run for run in words.find_runs(is_toxic) if is_toxic[run.start])
    return [
        (word_spans[run.start][0], word_spans[run.stop - 1][1], marginals[run].max())
        for run in toxic_runs
    ]


def train_tagger(
    sequences: DataFrame,
    max_sequences: int = 16_000,
    l2_penalty: float = 0.1,
    max_evaluations: int = 60,
) -> ToxicityModel:
    """Fit the CRF on at most ``max_sequences`` sentence-length rows of ``tokens``, ``tags`` and ``weight``.

    A tag is 1 for toxic, 0 for clean, or null if unknown; the likelihood marginalizes over unknown tags. Rows with
    a null column or mismatched token and tag counts are dropped. A model trained on no rows tags nothing as toxic.
    """
    valid_df = (
        sequences.select("tokens", "tags", "weight")
        .dropna()
        .filter("size(tokens) = size(tags)")
    )
    rows = bounded_sample(valid_df, max_sequences).collect()
    vocab, features = {"": 0}, {}
    # The empty token is the end-of-sequence marker.
    token_ids = np.array(
        [
            vocab.setdefault(t or "", len(vocab))
            for row in rows
            for t in [*row.tokens, ""]
        ],
        int,
    )
    tags = np.array([tag for row in rows for tag in [*row.tags, CLEAN]], float)
    sample_weights = np.repeat(
        [float(row.weight) for row in rows], [len(row.tags) + 1 for row in rows]
    )
    pairs = [
        (i, features.setdefault(f, len(features)))
        for t, i in vocab.items()
        for f in extract_token_features(t)
    ]
    vocab_ids, feature_ids = np.array(pairs).T
    tag_factors = np.where(tags == TOXIC, _CERTAIN_POTENTIAL, tags != CLEAN)
    log_correction = np.log(_CERTAIN_POTENTIAL) * ((tags == TOXIC) & (token_ids > 0))
    prior = np.append(np.zeros(len(features)), [-5.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = _potentials(
            np.bincount(vocab_ids, params[feature_ids]) + params[-2]
        )[token_ids] * (token_ids > 0)
        free, clamped = (
            forward_backward(p, _potentials(params[-1]))
            for p in (potentials, potentials * tag_factors)
        )
        token_grad = np.bincount(
            token_ids, sample_weights * (free.marginals - clamped.marginals), len(vocab)
        )
        coupling_grad = sample_weights @ (free.n_neighbours - clamped.n_neighbours)
        gradient = np.append(
            np.bincount(feature_ids, token_grad[vocab_ids]),
            [token_grad.sum(), coupling_grad],
        )
        loss = sample_weights @ (
            free.log_weights - clamped.log_weights + log_correction
        )
        delta = params - prior
        return loss + l2_penalty * (delta @ delta) / 2, gradient + l2_penalty * delta

    *weights, bias, log_coupling = minimize(
        objective, prior, max_evaluations, tolerance=1e-4
    ).tolist()
    return ToxicityModel(dict(zip(features, weights, strict=True)), bias, log_coupling)


def calibrate(
    model: ToxicityModel,
    labelled_df: DataFrame,
    max_rows: int = 50_000,
    l2_penalty: float = 0.02,
):
    """Calibrate scores by logistic regression on at most ``max_rows`` rows of ``text``, ``toxic`` and ``weight``."""
    valid_df = labelled_df.select("text", "toxic", "weight").dropna()
    tagged_df = valid_df.select(
        "toxic", "weight", model.tagged()["evidence"].alias("evidence")
    )
    rows = bounded_sample(save(tagged_df), max_rows).collect()
    if len({row.toxic for row in rows}) < 2:
        return model
    labels, sample_weights, doc_features = (
        np.array(column, float) for column in zip(*rows, strict=True)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = doc_features @ weights
        loss = (
            sample_weights @ (np.logaddexp(0.0, margins) - labels * margins)
            + l2_penalty * (weights @ weights) / 2
        )
        return (
            loss,
            (sample_weights * (sigmoid(margins) - labels)) @ doc_features
            + l2_penalty * weights,
        )

    return replace(
        model,
        calibration=minimize(objective, np.zeros(doc_features.shape[1]), 200).tolist(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and the toxic ``spans`` with their offsets and probabilities.

    The score depends only on the text, which is never truncated. Text that is null or has no words scores 0 and
    has no spans; a token with probability exactly 0.5 is clean. Duplicate rows are each scored, empty input
    returns no rows, and existing columns with the same name as an output column are overwritten.
    """
    tagged = model.tagged()
    return expand_struct(
        docs,
        F.struct(
            model.score(tagged["evidence"]).alias("score"),
            tagged["spans"].alias("spans"),
        ),
    )
