"""Detect license notices by classifying each paragraph's license family and confirming it by template matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import license_templates, words
from barloom.llm.frames import bounded_sample, expand_struct
from barloom.llm.license_templates import UNKNOWN
from barloom.llm.optimize import minimize

NGram = bytes | tuple[bytes, bytes]

# This feature is present in every paragraph, so its weights act as the intercepts.
_BIAS_FEATURE = b""

_TEMPERATURES = np.geomspace(0.5, 4, 22)

_NOTICE_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "family": pa.string(),
    "probability": pa.float64(),
    "similarity": pa.float64(),
    "confirmed": pa.bool_(),
}
_SCAN_SCHEMA = (
    "n_paragraphs bigint, "
    "notices array<struct<start:int,end:int,family:string,probability:double,similarity:double,confirmed:boolean>>"
)


def find_paragraph_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) paragraph offsets. A paragraph ends at a blank line or a line that ends a sentence."""
    start, end, position = None, 0, 0
    for line in text.split("\n"):
        # Treat lines that contain only comment markers as blank.
        content = line.rstrip(" \t\r#*/")
        if content:
            start = position if start is None else start
            end = position + len(content)
        if start is not None and (not content or content[-1] in ".!?"):
            yield start, end
            start = None
        position += len(line) + 1
    if start is not None:
        yield start, end


def _extract_ngrams(text: str) -> list[NGram]:
    tokens = words.extract_normalized_words_from_text(text)
    return [_BIAS_FEATURE, *tokens, *pairwise(tokens)]


def _extract_bigrams(text: str) -> set[NGram]:
    return set(pairwise(words.extract_normalized_words_from_text(text)))


def _build_sparse_features(
    texts: Sequence[str], features: Mapping[NGram, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as binary features in CSR layout, returning the column indices and row offsets."""
    rows = [
        sorted(map(features.get, features.keys() & _extract_ngrams(text)))
        for text in texts
    ]
    return np.array(
        [column for row in rows for column in row], int
    ), words.sizes_to_offsets(list(map(len, rows)))


def _log_probabilities(
    weights: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    logits = np.add.reduceat(weights[indices], offsets[:-1])
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression on binary unigram and bigram features. Class 0 is ``unknown``.

    ``templates`` holds each family's templates as normalized bigram weights. Bigrams shared by many families
    are down-weighted.
    """

    classes: Sequence[str]
    features: Mapping[NGram, int]
    weights: np.ndarray
    templates: Mapping[str, Sequence[Mapping[NGram, float]]]

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        return np.exp(
            _log_probabilities(
                self.weights, *_build_sparse_features(texts, self.features)
            )
        )

    def similarity(self, text: str, family: str) -> float:
        """Return the weighted fraction (0 to 1) of the family's best-matching template found in ``text``."""
        bigrams = _extract_bigrams(text)
        scores = (
            sum(weight for bigram, weight in template.items() if bigram in bigrams)
            for template in self.templates.get(family, ())
        )
        return min(max(scores, default=0.0), 1.0)


def _build_weighted_templates(
    family_templates: Mapping[str, Sequence[str]],
) -> dict[str, list[dict[NGram, float]]]:
    n_families = Counter(
        bigram
        for texts in family_templates.values()
        for bigram in set().union(*map(_extract_bigrams, texts))
    )

    def compute_bigram_weights(text: str) -> dict[NGram, float]:
        inverse_freqs = {
            bigram: 1 / n_families[bigram] for bigram in sorted(_extract_bigrams(text))
        }
        return {
            bigram: value / sum(inverse_freqs.values())
            for bigram, value in inverse_freqs.items()
        }

    return {
        family: list(map(compute_bigram_weights, texts))
        for family, texts in family_templates.items()
    }


def train_license_model(
    labeled_df: DataFrame | None = None,
    family_templates: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = 20_000,
    variations: int = 150,
    l2_penalty: float = 0.1,
) -> LicenseModel:
    """Train the classifier on ``variations`` augmented examples per family, using the built-in templates by default.

    Up to ``max_rows`` paragraphs from ``labeled_df`` (``text``, ``family``) are added; rows with nulls are
    dropped. 20% of all examples are held out to calibrate the probabilities, including that of ``unknown``,
    by temperature scaling.
    """
    family_templates = family_templates or license_templates.templates()
    examples = list(
        license_templates.generate_examples(family_templates, variations, seed=0)
    )
    if labeled_df is not None:
        valid_df = labeled_df.select("text", "family").dropna().distinct()
        examples += map(tuple, bounded_sample(valid_df, max_rows).collect())
    classes = [UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN})]
    val_set = examples[::5]
    train_set = [example for i, example in enumerate(examples) if i % 5]
    features = {
        ngram: i
        for i, ngram in enumerate(
            dict.fromkeys(g for text, _ in train_set for g in _extract_ngrams(text))
        )
    }

    def encode_examples(
        dataset: list[tuple[str, str]],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts, families = zip(*dataset, strict=True)
        return *_build_sparse_features(texts, features), np.equal.outer(
            np.array(families), np.array(classes)
        )

    indices, offsets, labels = encode_examples(train_set)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_probabilities(
            params.reshape(len(features), -1), indices, offsets
        )
        errors = np.repeat((np.exp(log_probs) - labels).T, np.diff(offsets), axis=1)
        gradient = np.column_stack(
            [np.bincount(indices, error, len(features)) for error in errors]
        )
        return (
            l2_penalty * (params @ params) / 2 - log_probs[labels].sum(),
            gradient.ravel() + l2_penalty * params,
        )

    weights = minimize(objective, np.zeros(len(features) * len(classes)), 80).reshape(
        len(features), -1
    )
    *val_features, val_labels = encode_examples(val_set)
    temperature = max(
        _TEMPERATURES,
        key=lambda t: _log_probabilities(weights / t, *val_features)[val_labels].sum(),
    )
    return LicenseModel(
        classes,
        features,
        weights / temperature,
        _build_weighted_templates(family_templates),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Classify every paragraph and add ``n_paragraphs``, ``notices`` and ``licenses``.

    A paragraph is a notice if its predicted class is a license family with at least ``min_probability``.
    All others, including ties with ``unknown``, are treated as unknown. Each notice has offsets, ``family``,
    ``probability`` and ``similarity`` to that family's templates, and is ``confirmed`` if the similarity is
    at least ``min_similarity``. ``licenses`` is the sorted list of confirmed families.

    Null and empty texts have no paragraphs. Duplicate rows each get a result. Empty input returns no rows,
    and existing columns with the same name as an output column are replaced.
    """

    def scan_batch(batch: pa.StringArray) -> pa.Array:
        texts = words.as_list(batch)
        spans = [
            (row, start, end)
            for row, text in enumerate(texts)
            for start, end in find_paragraph_spans(text)
        ]
        probabilities = model.probabilities(
            [texts[row][start:end] for row, start, end in spans]
        )
        predictions = probabilities.argmax(axis=1)
        notices = [[] for _ in texts]
        for i in np.flatnonzero(
            (predictions > 0) & (probabilities.max(axis=1) >= min_probability)
        ):
            (row, start, end), family = spans[i], model.classes[predictions[i]]
            similarity = model.similarity(texts[row][start:end], family)
            notices[row].append(
                (
                    start,
                    end,
                    family,
                    probabilities[i].max(),
                    similarity,
                    similarity >= min_similarity,
                )
            )
        n_paragraphs = np.bincount(
            np.array([row for row, _, _ in spans], int), minlength=len(texts)
        )
        notices_array = pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS)))
        return words.to_struct_array(n_paragraphs=n_paragraphs, notices=notices_array)

    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    scanned_df = expand_struct(docs, words.map_texts(lambda: scan_batch, _SCAN_SCHEMA))
    return scanned_df.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed["family"]))
    )
