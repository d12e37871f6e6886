"""Process a table of JSON prediction requests. Invalid requests get an error response and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import LINEAR
from barloom.operators import request_bodies, responses
from barloom.operators.saved_models import SavedModels
from barloom.session import run_concurrently
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.tables import read_table, read_text_table
from barloom.sources.versioned import overwrite_table


def _score_stored_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None, model_type: str = LINEAR
) -> DataFrame:
    models = SavedModels(spark, model_dir or data_dir).load(model_type)
    return responses.answer_requests(
        read_table(spark, data_dir, "predict_requests"), models
    )


def _write_responses(
    results: DataFrame, folder: str, model_type: str = LINEAR
) -> DataFrame:
    return overwrite_table(
        responses.build_response_documents(results, model_type), f"{folder}/responses"
    )


def _write_rejects(results: DataFrame, data_dir: str, folder: str) -> DataFrame:
    requests = read_table(results.sparkSession, data_dir, "predict_requests")
    return overwrite_table(
        responses.get_rejected_requests(requests, results), f"{folder}/rejects"
    )


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten requests in any supported JSON format into one row per bar, in payload order."""
    parsed_df = request_bodies.parse_requests(
        read_text_table(spark, data_dir, "predict_requests")
    )
    valid_df = parsed_df.filter(F.col("bars").isNotNull()).select("request_id", "bars")
    return request_bodies.explode_bars(valid_df.dropDuplicates(["request_id"]))


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Determine the HTTP status of each request and write the failed requests to ``rejects``."""
    statuses = materialize(
        _score_stored_requests(spark, data_dir, model_dir).select(
            "request_id", "status", "reason", "n_bars"
        )
    )
    _write_rejects(
        statuses, data_dir, resolve_output_folder(spark, out_dir, "validate_requests")
    )
    return statuses


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_type: str = LINEAR,
) -> DataFrame:
    """Score the bars in each request and return a summary of the responses.

    JSON documents are written to ``responses`` and failed requests to ``rejects``. Requests must include any extra
    columns that the model was trained on.
    """
    folder = resolve_output_folder(spark, out_dir, "score_requests")
    results = materialize(
        _score_stored_requests(spark, data_dir, model_dir, model_type)
    )
    responses_df, _ = run_concurrently(
        spark,
        lambda: _write_responses(results, folder, model_type),
        lambda: _write_rejects(results, data_dir, folder),
    )
    return responses.summarize_responses(responses_df)


def response_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the JSON response to each request, then explode the stored responses into one row per prediction."""
    folder = resolve_output_folder(spark, out_dir, "response_documents")
    return responses.explode_response_items(
        _write_responses(_score_stored_requests(spark, data_dir, model_dir), folder)
    )


def model_health(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report whether a saved linear model is available for each requested symbol."""
    request_stats = (
        read_table(spark, data_dir, "predict_requests")
        .groupBy("symbol")
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.max("received_at").alias("last_request_at"),
        )
    )
    models = read_table(spark, model_dir or data_dir, "linear_models")
    return (
        request_stats.join(
            models.select("symbol", F.lit(True).alias("model_loaded")), "symbol", "left"
        )
        .fillna(False, "model_loaded")
        .withColumn(
            "health", F.when(F.col("model_loaded"), "healthy").otherwise("unhealthy")
        )
    )
