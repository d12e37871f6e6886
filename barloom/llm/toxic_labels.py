"""Train the toxicity tagger with weak supervision from document-level labels.

A *cue* is a word or stem that is significantly overrepresented in toxic documents. Tokens with a cue
are tagged toxic in toxic documents, all tokens in clean documents are tagged clean, and ambiguous tokens are
left unlabelled for the conditional random field (CRF) to infer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import words
from barloom.llm.frames import bounded_sample, save
from barloom.llm.toxicity import (
    CLEAN,
    TOXIC,
    ToxicityModel,
    calibrate,
    extract_token_features,
    train_tagger,
)
from barloom.session import get_parallelism

_TOKEN_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and feature selection limits for training.

    Training uses at most ``max_documents`` labelled documents per class, weighted to represent the full class, and
    their top ``max_cues`` cues. At least ``min_toxic_share`` of the documents containing a cue must be toxic. The CRF
    is trained on at most ``max_windows`` windows of ``window`` tokens with a cue, and at most as many without.
    """

    max_documents: int = 6_000
    max_cues: int = 10_000
    min_toxic_share: float = 0.75
    max_windows: int = 8_000
    window: int = 16


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Materialize a stratified sample of ``text``, ``toxic`` and ``weight``. Duplicate texts count once per class."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(CLEAN, TOXIC)
    )
    valid_labels = save(
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    class_samples = [
        bounded_sample(
            valid_labels.filter(F.col("toxic") == label), max_per_class, n
        ).withColumn("weight", F.lit(max(n / max_per_class, 1.0)))
        for label, n in (
            {CLEAN: 0} | dict(valid_labels.groupBy("toxic").count().collect())
        ).items()
    ]
    # Safe to broadcast: the sampled labels have at most 2 * max_per_class rows.
    sampled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(reduce(DataFrame.union, class_samples)), "doc_id")
    )
    return save(
        sampled_docs.drop("doc_id")
        .distinct()
        .repartition(get_parallelism(docs.sparkSession), "text")
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each feature, by class."""
    get_features = lru_cache(_TOKEN_CACHE_SIZE)(
        lambda token: extract_token_features(token.decode())
    )
    for batch in batches:
        for row_slice, _ in words.iter_text_slices(batch["text"]):
            counts = {}
            for row in batch[row_slice].to_pylist():
                features = set().union(
                    *map(
                        get_features,
                        set(words.extract_normalized_words_from_text(row["text"])),
                    )
                )
                counts.setdefault((row["toxic"], row["weight"]), Counter()).update(
                    features
                )
            for (toxic, weight), counter in counts.items():
                yield pa.record_batch(
                    {
                        "feature": pa.array(list(counter), pa.string()),
                        "n": pa.array(list(counter.values()), pa.int64()),
                        "toxic": pa.repeat(toxic, len(counter)),
                        "weight": pa.repeat(weight, len(counter)),
                    }
                )


def _select_cues(
    sample: DataFrame, settings: TrainingSettings
) -> tuple[set[str], set[str]]:
    """Return the cues and the ambiguous features, whose association with toxicity may be due to chance.

    A cue's likelihood ratio against the base rate must exceed the number of features tested.
    """
    n = F.col("n")
    toxic = F.col("toxic")
    weight = F.col("weight")
    feature_counts = save(
        sample.mapInArrow(
            _count_features, "feature string, n bigint, toxic bigint, weight double"
        )
        .groupBy("feature")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * toxic).alias("toxic"),
            (F.sum(n * toxic * weight) / F.sum(n * weight)).alias("share"),
        )
        .filter(n > 2)
    )
    n_tested, n_total, n_toxic = feature_counts.agg(
        F.count("*"), F.sum(n), F.sum(toxic)
    ).first()
    if not n_tested or n_toxic in (0, n_total):
        return set(), set()
    base_rate = n_toxic / n_total
    log_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (n * expected_rate))
        ).otherwise(0.0)
        for observed, expected_rate in ((toxic, base_rate), (n - toxic, 1 - base_rate))
    )
    candidates = feature_counts.filter(
        (F.col("share") >= settings.min_toxic_share / 2) & (toxic > n * base_rate)
    )
    ranked_candidates = candidates.withColumn("log_ratio", log_ratio).orderBy(
        F.desc("log_ratio"), "feature"
    )
    rows = ranked_candidates.limit(settings.max_cues).collect()
    cues = {
        row.feature
        for row in rows
        if row.share >= settings.min_toxic_share and row.log_ratio > log(n_tested)
    }
    return cues, {row.feature for row in rows} - cues


def _build_tagged_windows(
    sample: DataFrame, cues: set[str], ambiguous_features: set[str], window_size: int
) -> DataFrame:
    def tag_token(token: str) -> int | None:
        features = extract_token_features(token)
        return (
            TOXIC
            if not cues.isdisjoint(features)
            else CLEAN if ambiguous_features.isdisjoint(features) else None
        )

    def tokenize_and_tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_tags = words.WordCache(
            lambda uncached_tokens: list(map(tag_token, uncached_tokens)), pa.int32()
        )
        for batch in batches:
            for row_slice, texts in words.iter_text_slices(batch["text"]):
                tokens = words.extract_normalized_words(texts)
                columns = {"tokens": tokens.values, "tags": get_tags(tokens.values)}
                columns = {
                    name: pa.ListArray.from_arrays(tokens.offsets, values)
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "toxic": batch["toxic"][row_slice],
                        "weight": batch["weight"][row_slice],
                    }
                )

    def slice_window(start):
        return F.struct(
            F.slice("tokens", start, window_size).alias("tokens"),
            F.slice("tags", start, window_size).alias("tags"),
        )

    starts = F.sequence(F.lit(1), F.size("tokens"), F.lit(window_size))
    tags = F.when(F.col("toxic") == TOXIC, F.col("tags")).otherwise(
        F.array_repeat(F.lit(CLEAN), F.size("tags"))
    )
    return (
        sample.mapInArrow(
            tokenize_and_tag,
            "tokens array<string>, tags array<int>, toxic int, weight double",
        )
        .filter(F.size("tokens") > 0)
        .select("toxic", "weight", F.inline(F.transform(starts, slice_window)))
        .select(
            "tokens",
            tags.alias("tags"),
            "weight",
            F.array_contains("tags", TOXIC).eqNullSafe(True).alias("cued"),
        )
    )


def train_on_documents(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train the tagger and calibrate its document score from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Null IDs, null texts and other label values are ignored. A document with conflicting labels is treated as toxic.
    If there are no toxic documents, every score is near 0.
    """
    words.use_small_batches(docs.sparkSession)
    sample = _sample_labelled_documents(docs, labels, settings.max_documents)
    windows = save(
        _build_tagged_windows(sample, *_select_cues(sample, settings), settings.window)
    )
    # Stratify windows by their words rather than their tags, so sampling does not bias the odds the CRF learns.
    cue_windows, other_windows = (
        bounded_sample(windows.filter(condition), settings.max_windows)
        for condition in ("cued", "NOT cued")
    )
    model = train_tagger(
        save(cue_windows.union(other_windows)), 2 * settings.max_windows
    )
    return calibrate(model, sample, 2 * settings.max_documents)
