"""Registry of jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.plans import (
    audits,
    bars,
    datasets,
    evaluation,
    features,
    files,
    forecasting,
    ingest,
    nightly,
    requests,
    scoring,
    tracking,
    training,
)
from barloom.streaming import bars as bar_streams
from barloom.streaming import monitoring
from barloom.streaming import requests as request_streams

_JOBS = (
    ingest.validate_payloads,
    ingest.flatten_quotes,
    ingest.ingest_quotes,
    ingest.daily_refresh,
    ingest.merge_quote_snapshots,
    ingest.bar_revisions,
    ingest.refresh_status,
    bars.scan_bar_files,
    bars.bar_file_report,
    bars.clean_bar_files,
    bars.clean_bars,
    bars.quarantine_bad_bars,
    bars.cleaning_report,
    bars.approx_distinct_bars,
    bars.distinct_bars,
    bars.export_bars,
    features.feature_table,
    features.moving_averages,
    features.gains_and_losses,
    features.relative_strength_index,
    features.lag_features,
    features.rolling_volatility,
    features.price_momentum,
    features.update_features,
    datasets.chronological_split,
    datasets.fit_scalers,
    datasets.scale_features,
    datasets.training_samples,
    datasets.training_sequences,
    datasets.forecast_dataset,
    audits.series_readiness,
    audits.leakage_audit,
    audits.scaler_drift,
    audits.approx_feature_quantiles,
    audits.approx_time_cutoff,
    scoring.score,
    scoring.score_linear,
    scoring.score_forest,
    scoring.score_lstm,
    scoring.score_report,
    scoring.score_registered_models,
    scoring.score_trained_models,
    scoring.score_model_versions,
    scoring.score_bar_files,
    scoring.quotes_to_predictions,
    scoring.select_saved_model,
    requests.flatten_requests,
    requests.validate_requests,
    requests.score_requests,
    requests.response_documents,
    requests.model_health,
    evaluation.export_predictions,
    evaluation.align_predictions,
    evaluation.prediction_errors,
    evaluation.evaluate_splits,
    evaluation.latest_predictions,
    evaluation.baseline_skill,
    evaluation.approx_error_quantiles,
    tracking.log_runs,
    tracking.compare_models,
    tracking.select_best_model,
    tracking.register_winners,
    tracking.top_features,
    tracking.best_epochs,
    training.train_linear_per_symbol,
    training.train_forest_per_symbol,
    training.train_lstm_per_symbol,
    training.lstm_training_history,
    training.train_linear_pooled,
    training.train_forest_pooled,
    training.forest_importances,
    training.train_lstm_pooled,
    training.train_and_select,
    files.train_and_score_files,
    files.score_files,
    forecasting.forecast_next_close,
    forecasting.forecast_next_close_pooled,
    forecasting.select_forecast_model,
    forecasting.forecast_coming_close,
    forecasting.walk_forward_backtest,
    nightly.refresh_retrain_and_score,
    bar_streams.stream_refresh_bars,
    bar_streams.stream_clean_bars,
    bar_streams.stream_features,
    bar_streams.stream_latest_predictions,
    request_streams.stream_score_requests,
    request_streams.stream_request_health,
    monitoring.stream_prediction_errors,
    monitoring.stream_best_models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
