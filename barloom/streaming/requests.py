"""Streaming jobs for prediction requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.values import any_of, hour_start
from barloom.operators import responses
from barloom.operators.saved_models import Models
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.versioned import Table
from barloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    update_running_totals,
    snapshot_linear_models,
    write_stream_to_table,
)

_STATUS_COUNTS = {f"n_{status}": status for status in responses.STATUSES}


def _build_id_range_filter(requests: DataFrame) -> Column:
    """Build a predicate of at most 65 ranges covering all request ids in a batch.

    Ids mostly increase over time, so the predicate lets a scan skip most of a table. Ids are bucketed by log2
    distance from the maximum id, so one late id does not force a scan of everything after it.
    """
    ids = requests.select("request_id")
    distance_from_max = ids.agg(F.max("request_id")).scalar().cast("double") - F.col(
        "request_id"
    )
    ranges = (
        ids.withColumn("age", F.floor(F.log2(distance_from_max + 1)))
        .groupBy("age")
        .agg(F.min(ids[0]), F.max(ids[0]))
    )
    return any_of(
        [
            F.lit(False),
            *(
                F.col("request_id").between(low, high)
                for _, low, high in ranges.collect()
            ),
        ]
    )


def _score_new_requests(
    requests: DataFrame, processed_table: Table, models: Models
) -> DataFrame:
    """Score requests not yet in ``processed_table``. Its id column is the only deduplication state needed."""
    if processed_table.latest_version() is not None:
        processed_ids = (
            processed_table.read()
            .select("request_id")
            .filter(_build_id_range_filter(requests))
        )
        requests = materialize(requests.join(processed_ids, "request_id", "left_anti"))
    return responses.answer_requests(requests, models)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Store one JSON response per incoming request, even if it is delivered more than once."""
    folder = resolve_output_folder(spark, out_dir, "stream_score_requests")
    models = snapshot_linear_models(spark, model_dir or data_dir)
    responses_table = Table(
        spark, f"{folder}/responses", schema=responses.RESPONSE_SCHEMA
    )

    def process_batch(requests: DataFrame, _: int) -> DataFrame:
        return responses.build_response_documents(
            _score_new_requests(requests, responses_table, models)
        )

    write_stream_to_table(
        pace.read(spark, data_dir, "predict_requests"),
        responses_table,
        process_batch,
        pace,
    )
    return responses.summarize_responses(responses_table.read())


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly request counts by status. Late requests are counted in their event-time hour."""
    folder = resolve_output_folder(spark, out_dir, "stream_request_health")
    models = snapshot_linear_models(spark, model_dir or data_dir)
    status_table = Table(spark, f"{folder}/request_statuses")
    count_fields = ", ".join(
        f"{name} bigint" for name in ("n_requests", *_STATUS_COUNTS, "n_bars")
    )
    hourly_table = Table(
        spark,
        f"{folder}/hourly_counts",
        ["hour_start"],
        f"hour_start timestamp_ntz, {count_fields}",
    )

    def process_batch(requests: DataFrame, batch_id: int) -> DataFrame:
        columns = "request_id", "received_at", "status", "reason", "n_bars"
        new_statuses = status_table.add(
            lambda: _score_new_requests(requests, status_table, models).select(
                *columns
            ),
            batch_id,
        )
        increments = new_statuses.groupBy(
            hour_start(F.col("received_at")).alias("hour_start")
        ).agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in _STATUS_COUNTS.items()
            ),
            F.sum(
                F.when(F.col("reason") == responses.OK, F.col("n_bars")).otherwise(0)
            ).alias("n_bars"),
        )
        return update_running_totals(hourly_table, increments)

    write_stream_to_table(
        pace.read(spark, data_dir, "predict_requests"),
        hourly_table,
        process_batch,
        pace,
    )
    return hourly_table.read()
