"""Build responses to prediction requests. Each request includes its own history, so no stored bars are needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.columns import LINEAR, LOOKBACK, LSTM
from barloom.functions.metrics import error_metrics
from barloom.functions.values import all_of
from barloom.models import linear
from barloom.operators import features, request_bodies
from barloom.operators.saved_models import Models
from barloom.operators.series import (
    SeriesLayout,
    make_join_step,
    make_row_number_step,
    apply_per_series,
)
from barloom.sources.folders import materialize

OK = "ok"
NO_MODEL = "no_model"
TOO_SHORT = "too_short"

# HTTP status and error message for each reason code.
RESPONSES_BY_REASON = {
    OK: (200, None),
    request_bodies.NO_DATA: (400, "No data provided or invalid format"),
    request_bodies.BAD_JSON: (500, "The body is not valid JSON"),
    request_bodies.BAD_DATA: (500, "The data cannot be read as bars"),
    TOO_SHORT: (500, "The bars give no complete feature row"),
    NO_MODEL: (503, "Model not loaded"),
}
STATUSES = sorted({status for status, _ in RESPONSES_BY_REASON.values()})

DOCUMENT_SCHEMA = (
    "model string, predictions array<struct<date:string,actual:double,predicted:double>>, "
    "metrics struct<mse:double,rmse:double,mae:double>, error string"
)
RESPONSE_SCHEMA = "request_id bigint, status bigint, document string"


def _lookup_by_reason(mapping: dict[str, int | str | None]) -> Column:
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        F.col("reason")
    ]


def _join_models(requests: DataFrame, models: Models) -> DataFrame:
    """Deduplicate requests and join each symbol's lightweight model columns. The lookup uses only IDs and symbols."""
    request_keys_df = requests.select("request_id", "symbol").filter(
        F.col("symbol").isNotNull()
    )
    matched_df = request_keys_df.distinct()
    if not models.card.pooled:
        model_columns = [
            name for name in ("extras", "intercept") if name in models.table.columns
        ]
        model_params_df = models.table.select(
            "symbol",
            *model_columns,
            *(["weights"] if models.model_type == LINEAR else []),
        )
        matched_df = SeriesLayout.measure(request_keys_df).lookup(
            matched_df, model_params_df
        )
    elif models.model_type == LINEAR:
        matched_df = linear.with_pooled_model(matched_df, models.table)
    elif models.model_type == LSTM:
        matched_df = SeriesLayout.measure(request_keys_df).lookup(
            matched_df, models.symbols()
        )
    matched_df = matched_df.drop("symbol").withColumn("has_model", F.lit(True))
    return requests.dropDuplicates(["request_id"]).join(
        matched_df, "request_id", "left"
    )


def _predict_with_large_models(df: DataFrame, models: Models) -> DataFrame:
    """Add ``predicted`` using forest or LSTM models, which are too large to join onto each request.

    A symbol's requests are scored as one series, and sequences that cross a request boundary are dropped.
    """
    df = materialize(df)
    join_keys = ["request_id", "row_no"]
    min_preceding_rows = (
        LOOKBACK - 1 + models.card.gap if models.model_type == LSTM else 0
    )
    complete_df = df.filter("is_complete").withColumn(
        "n_before", F.row_number().over(_request_window()) - 1
    )
    scored_df = apply_per_series(
        complete_df, make_row_number_step(join_keys), models.predict()
    ).filter(F.col("n_before") >= min_preceding_rows)
    return df.join(scored_df.select(*join_keys, "predicted"), join_keys, "left")


def _request_window() -> WindowSpec:
    return Window.partitionBy("request_id").orderBy("row_no")


def answer_requests(requests: DataFrame, models: Models) -> DataFrame:
    """Return one row per distinct request with ``status``, ``reason``, ``n_bars``, ``predictions`` and error metrics.

    Duplicates are merged before the shuffle on ``request_id``; parsing, the windows and the final
    aggregation reuse that partitioning. A request's bars arrive in one row, so its group size is bounded.
    """
    feature_set = models.card.features
    has_model = F.col("has_model")
    deduplicated_df = _join_models(requests, models).withColumn(
        "body", F.when(has_model, F.col("body"))
    )
    parsed_df = request_bodies.parse_requests(deduplicated_df, models.card)
    bars = request_bodies.explode_bars(
        parsed_df.withColumn(
            "fault", F.when(has_model, F.col("fault")).otherwise(NO_MODEL)
        )
    )
    bars = features.zero_unused_extras(
        features.nullify_non_finite_extras(
            features.nullify_non_finite_bars(bars), feature_set
        ),
        feature_set,
    )
    is_complete = all_of(
        [
            features.is_complete(feature_set.target, feature_set.lags),
            *map(F.isnotnull, feature_set.extra_columns),
        ]
    )
    features_df = features.add_indicators(
        bars, _request_window(), feature_set.target, feature_set.lags
    ).withColumns({"actual": F.col(feature_set.target), "is_complete": is_complete})
    if models.model_type == LINEAR:
        scored_df = features_df.withColumn(
            "predicted",
            F.when(F.col("is_complete"), linear.prediction(feature_set.columns)),
        )
    else:
        scored_df = _predict_with_large_models(features_df, models)
    prediction = F.when(
        F.col("predicted").isNotNull(),
        F.struct("row_no", "row_label", "actual", "predicted"),
    )
    reason = F.coalesce(
        "fault", F.when(F.count("predicted") > 0, OK).otherwise(TOO_SHORT)
    )
    results_df = scored_df.groupBy("request_id", "received_at", "fault").agg(
        reason.alias("reason"),
        (F.max("row_no") + 1).alias("n_bars"),
        F.sort_array(F.collect_list(prediction)).alias("predictions"),
        *error_metrics(),
    )
    status = _lookup_by_reason(
        {reason: status for reason, (status, _) in RESPONSES_BY_REASON.items()}
    )
    return results_df.withColumn("status", status.cast("bigint")).drop("fault")


def build_response_documents(
    results_df: DataFrame, model_type: str = LINEAR
) -> DataFrame:
    """Serialize each result to a JSON ``document``, keeping its ``request_id`` and ``status``."""
    predictions = F.transform(
        "predictions",
        lambda item: F.struct(
            item["row_label"].alias("date"),
            item["actual"].alias("actual"),
            item["predicted"].alias("predicted"),
        ),
    )
    success_payload = F.struct(
        F.lit(model_type).alias("model"),
        predictions.alias("predictions"),
        F.struct("mse", "rmse", "mae").alias("metrics"),
    )
    error_payload = F.struct(
        _lookup_by_reason(
            {reason: message for reason, (_, message) in RESPONSES_BY_REASON.items()}
        ).alias("error")
    )
    document = F.when(F.col("reason") == OK, F.to_json(success_payload)).otherwise(
        F.to_json(error_payload)
    )
    return results_df.select("request_id", "status", document.alias("document"))


def _parse_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        "request_id",
        "status",
        F.inline(F.array(F.from_json("document", DOCUMENT_SCHEMA))),
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return the prediction count, last prediction and error metrics for each stored response."""
    return _parse_responses(responses).selectExpr(
        "request_id",
        "status",
        "bigint(coalesce(array_size(predictions), 0)) as n_predictions",
        "try_element_at(predictions, -1).date as last_label",
        "try_element_at(predictions, -1).predicted as last_predicted",
        "metrics.*",
    )


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Explode stored responses to one row per prediction, numbered from 1. Error responses get ``item_no`` 0."""
    exploded_df = _parse_responses(responses).select(
        "*", F.posexplode_outer("predictions").alias("place", "item")
    )
    return exploded_df.selectExpr(
        "request_id",
        "bigint(coalesce(place + 1, 0)) as item_no",
        "status",
        "model",
        "item.date as row_label",
        "item.actual",
        "item.predicted",
        "metrics.*",
        "error as error_text",
    )


def get_rejected_requests(requests: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the original rows of failed requests, deduplicated, with ``status`` and ``reason``."""
    failures_df = results_df.filter(F.col("reason") != OK).select(
        "request_id", "status", "reason"
    )
    return apply_per_series(
        requests, make_join_step(failures_df), keys=["request_id"]
    ).distinct()
