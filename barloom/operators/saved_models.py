"""Load saved models by latest fit, registered version or training run."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import FOREST, LINEAR, LSTM, MODEL_TYPES
from barloom.models import forest, linear, lstm, tasks
from barloom.models.cards import ModelCard
from barloom.operators import datasets
from barloom.operators.series import Series, Step
from barloom.sources.folders import materialize_keys
from barloom.sources.tables import MODEL_TABLES, SCALER_COLUMNS, has_table, read_table


def check_model_type(model_type: str) -> None:
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"The model type must be one of {', '.join(MODEL_TYPES)}, not {model_type!r}"
        )


@dataclass(frozen=True)
class Models:
    """Models that share a type and model card. ``table`` holds one model per symbol or a single pooled model."""

    model_type: str
    card: ModelCard
    table: DataFrame
    scalers: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames to save, keyed by table name."""
        table_names = MODEL_TABLES[self.model_type]
        model_tables = {
            (
                table_names.pooled if self.card.pooled else table_names.per_symbol
            ): self.table
        }
        return (
            model_tables | {"saved_scalers": self.scalers}
            if self.model_type == LSTM
            else model_tables
        )

    def symbols(self) -> DataFrame | None:
        """Return the symbols that can be scored, or None if the models apply to any symbol."""
        symbols_df = self.scalers if self.card.pooled else self.table
        return None if symbols_df is None else symbols_df.select("symbol")

    def predict(self) -> Step:
        """Return a step that adds ``model_type``, ``actual`` and ``predicted`` to the feature rows it can score."""
        predict_step = {LINEAR: self._linear, FOREST: self._forest, LSTM: self._lstm}[
            self.model_type
        ]()
        return lambda rows, series: predict_step(rows, series).withColumns(
            self._labels()
        )

    def predict_versions(self, rows: DataFrame, series: Series) -> DataFrame:
        """Score rows like :meth:`predict`, with several models per symbol. Each prediction has a ``model_id``."""
        feature_cols = self.card.features.columns
        if self.model_type == LINEAR:
            versions = tasks.group_model_versions(
                self.table.select("symbol", "model_id", "intercept", "weights"), series
            )
            joined = series.lookup(rows, versions).select(
                *rows.columns, F.inline("versions")
            )
            scored = joined.withColumn("predicted", linear.prediction(feature_cols))
        elif self.model_type == FOREST:
            scored = forest.predict_versions(rows, self.table, feature_cols, series)
        else:
            sequences = datasets.build_sequences(
                rows, series, self.card.gap, features=feature_cols, unscaled=True
            )
            scored = lstm.predict_versions(
                sequences.drop("step_positions"), self.table, series
            )
        return scored.withColumns(self._labels())

    def _labels(self) -> dict[str, Column]:
        return {
            "model_type": F.lit(self.model_type),
            "actual": F.col(self.card.features.target),
        }

    def _linear(self) -> Step:
        predicted = linear.prediction(self.card.features.columns)
        if self.card.pooled:
            return lambda rows, _: linear.with_pooled_model(
                rows, self.table
            ).withColumn("predicted", predicted)
        weights = self.table.select("symbol", "intercept", "weights")
        return lambda rows, series: series.lookup(rows, weights).withColumn(
            "predicted", predicted
        )

    def _forest(self) -> Step:
        if not self.card.pooled:
            feature_cols = self.card.features.columns
            return lambda rows, series: forest.predict_per_symbol(
                rows, series.narrow(self.table), feature_cols, series
            )
        predicted = forest.shared_prediction(self.table)
        return lambda rows, _: rows.withColumn("predicted", predicted)

    def _lstm(self) -> Step:
        pooled_prediction = (
            lstm.shared_prediction(self.table) if self.card.pooled else None
        )
        scalers = (self.table if self.scalers is None else self.scalers).select(
            "symbol", *SCALER_COLUMNS
        )

        def predict(rows: DataFrame, series: Series) -> DataFrame:
            # Numbering sorts or materializes the rows, so do it before the scaler join triples their width.
            numbered = (
                rows
                if "feature_no" in rows.columns
                else series.renumber(rows, "pos", "feature_no")
            )
            with_scalers = series.lookup(numbered, scalers)
            sequences = datasets.build_sequences(
                with_scalers, series, self.card.gap, features=self.card.features.columns
            )
            if pooled_prediction is None:
                scored = lstm.predict_per_symbol(
                    sequences.drop("step_positions"), series.narrow(self.table), series
                )
            else:
                scored = sequences.withColumn("predicted_scaled", pooled_prediction)
            return scored.withColumn(
                "predicted", datasets.unscale_target("predicted_scaled")
            )

        return predict


def _get_latest_models(
    models: DataFrame, candidates: DataFrame, *keys: str
) -> DataFrame:
    """Return the latest candidate model per key, breaking ties by highest ID. Ranking reads only metadata columns."""
    latest_ids = candidates.groupBy(*keys).agg(
        F.max(F.struct("saved_at", "model_id"))["model_id"].alias("model_id")
    )
    return models.join(
        materialize_keys(latest_ids.select("model_id")), "model_id", "left_semi"
    )


@dataclass(frozen=True)
class SavedModels:
    """Loader for a folder of models that predict ``horizon`` bars ahead. Models with another horizon raise an error.

    Models without a card, such as those in the input tables, predict the same-row close from the default features.
    """

    spark: SparkSession
    folder: str
    horizon: int = 0

    def has(self, name: str) -> bool:
        return has_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def load(self, model_type: str) -> Models:
        """Load the latest fit of a model type, whether per-symbol or pooled."""
        check_model_type(model_type)
        names = MODEL_TABLES[model_type]
        existing = list(filter(self.has, (names.per_symbol, names.pooled))) or [
            names.per_symbol
        ]
        fits = [
            fit
            for name in existing
            for fit in self._by_card(model_type, self.table(name), name == names.pooled)
        ]
        if len(existing) > 1 and not any(saved_at for saved_at, _ in fits):
            raise ValueError(
                f"{self.folder} has both {' and '.join(existing)}, and nothing tells which is newer"
            )
        _, latest = max(fits, key=lambda fit: (fit[0] is not None, fit[0] or 0))
        return self._checked(
            replace(
                latest,
                scalers=self.table("saved_scalers") if model_type == LSTM else None,
            )
        )

    def newest_trained(self, model_type: str) -> list[Models]:
        """Return each symbol's latest model of the given type across all training runs."""
        check_model_type(model_type)
        models = self._trained(model_type)
        return (
            []
            if models is None
            else self._groups(model_type, _get_latest_models(models, models, "symbol"))
        )

    def of_runs(self, runs: DataFrame) -> list[Models]:
        """Return the models saved by the given runs, identified by ``symbol``, ``model_type`` and ``run_id``."""
        groups = []
        for model_type in MODEL_TYPES:
            if (models := self._trained(model_type)) is not None:
                matched = models.join(
                    runs.filter(F.col("model_type") == model_type),
                    ["symbol", "run_id"],
                    "left_semi",
                )
                groups += self._groups(
                    model_type, _get_latest_models(models, matched, "symbol", "run_id")
                )
        return groups

    def of_versions(self, entries: DataFrame) -> list[Models]:
        """Return the models matching the given ``symbol``, ``model_type`` and ``model_version`` entries.

        An unversioned folder holds only one model per type and symbol, so the version is ignored in that case.
        """
        model_types = [
            row.model_type for row in entries.select("model_type").distinct().collect()
        ] or [LINEAR]
        if not any(
            self.has(table_names.versions) for table_names in MODEL_TABLES.values()
        ):
            return list(map(self.load, model_types))
        runs = self.table("model_registry").join(
            entries, ["symbol", "model_type", "model_version"], "left_semi"
        )
        return [
            models for models in self.of_runs(runs) if models.model_type in model_types
        ]

    def _trained(self, model_type: str) -> DataFrame | None:
        """Return all models of a type with a known training run. LSTM models include their scalers."""
        table_names = MODEL_TABLES[model_type]
        if self.has(table_names.trained):
            return self.table(table_names.trained)
        if (
            not self.has(table_names.per_symbol)
            or "run_id" not in (current := self.table(table_names.per_symbol)).columns
        ):
            return None
        if model_type == LSTM:
            current = current.join(
                self.table("saved_scalers").select("symbol", *SCALER_COLUMNS), "symbol"
            )
        if not self.has(table_names.versions):
            return current
        versions = self.table(table_names.versions)
        return versions.unionByName(current.join(versions, "model_id", "left_anti"))

    def _by_card(
        self, model_type: str, table: DataFrame, pooled: bool = False
    ) -> list[tuple]:
        """Group models by model card, returning a (latest save time, models) tuple per group."""
        if "card" not in table.columns:
            return [(None, Models(model_type, ModelCard(pooled=pooled), table))]
        groups = []
        for card_json, saved_at in (
            table.groupBy("card").agg(F.max("saved_at")).collect()
        ):
            card = (
                ModelCard.from_json(card_json)
                if card_json
                else ModelCard(pooled=pooled)
            )
            groups.append(
                (
                    saved_at,
                    Models(
                        model_type,
                        card,
                        table.filter(F.col("card").eqNullSafe(card_json)),
                    ),
                )
            )
        return groups or [
            (
                None,
                Models(
                    model_type, ModelCard(horizon=self.horizon, pooled=pooled), table
                ),
            )
        ]

    def _groups(self, model_type: str, table: DataFrame) -> list[Models]:
        return [self._checked(models) for _, models in self._by_card(model_type, table)]

    def _checked(self, models: Models) -> Models:
        if models.card.horizon != self.horizon:
            message = f"The {models.model_type} models in {self.folder} have a horizon of {models.card.horizon} bars"
            raise ValueError(f"{message}, but this job needs one of {self.horizon}")
        return models
