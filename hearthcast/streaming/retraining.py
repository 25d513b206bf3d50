"""Streaming scorer that monitors prediction error and retrains its model when performance degrades."""

import logging
import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, floor, lit, unix_seconds

from hearthcast.functions.metrics import rmse
from hearthcast.models.fitting import DEFAULT_SETTINGS, ForestSettings, fit_forest
from hearthcast.models.forest import Forest, prediction
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.messages import filter_labelled_requests
from hearthcast.operators.splits import assign_split
from hearthcast.profiles import DatasetProfile
from hearthcast.sources.model_store import ModelStore
from hearthcast.storage import Files, cached
from hearthcast.streaming.runs import StreamJob
from hearthcast.streaming.tables import BatchTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainPolicy:
    """Check RMSE after at least ``min_results`` new results; retrain if it exceeds ``tolerance`` times the baseline.

    Each check evaluates the latest ``recent_hours`` of event time, extended as needed to include
    ``min_results`` results. It also evaluates all results since the previous check.
    """

    min_results: int = 200
    tolerance: float = 1.2
    settings: ForestSettings = DEFAULT_SETTINGS
    recent_hours: int = 24


DEFAULT_POLICY = RetrainPolicy()


@dataclass(frozen=True)
class _ServingState:
    """The served model, its baseline RMSE, and error totals since the last check (from ``since_batch`` onward)."""

    model_path: str
    since_batch: int = 0
    usual_rmse: float | None = None
    n_results: int = 0
    squared_errors: float = 0.0


class RetrainingScorer(StreamJob):
    """Scores labelled requests and switches to a retrained model between micro-batches.

    The initial baseline is the served model's RMSE on ``base_rows``, so even the first micro-batch can
    trigger a switch. A candidate is fitted on ``base_rows`` and the requests seen so far, and is promoted only
    if it outperforms the served model on a holdout set of recent requests. Serving state is persisted after
    each micro-batch, so a restart resumes with the same model.
    """

    rereads_batch = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ModelStore,
        profile: DatasetProfile,
        base_rows: DataFrame,
        policy: RetrainPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, folder)
        self.store = store
        self.profile = profile
        self.policy = policy
        self.features = profile.wire_fields
        self.base_rows = profile.usable(base_rows).select(
            *profile.as_wire_fields(), col(profile.label).alias("actual_price")
        )
        numeric_schema = ", ".join(
            f"{name} double"
            for name in (*self.features, "actual_price", "predicted_price")
        )
        schema = (
            f"message_id long, record_ts timestamp, {numeric_schema}, model_path string"
        )
        self.scored = BatchTable(spark, f"{folder}/scored", schema)
        self._files = Files(spark)
        self._loaded: dict[str, Forest] = {}

    def transform(self, requests_df: DataFrame) -> DataFrame:
        labelled_df = filter_labelled_requests(requests_df, self.features)
        return labelled_df.select(
            "message_id", "record_ts", *self.features, "actual_price"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._files.exists(self._decision_path(batch_id)):
            return
        state = self._serving_before(batch_id)
        scoring_columns = {
            "predicted_price": prediction(
                self._forest(state.model_path), map_model_inputs(self.features)
            ),
            "model_path": lit(state.model_path),
        }
        self.scored.write(batch_id, batch_df.withColumns(scoring_columns))
        error = col("predicted_price") - col("actual_price")
        scored_df = self.scored.read().filter(col("batch_id") == batch_id)
        count, squared_error_sum = scored_df.agg(
            F.count("*"), F.sum(error * error)
        ).first()
        state = replace(
            state,
            n_results=state.n_results + count,
            squared_errors=state.squared_errors + (squared_error_sum or 0.0),
        )
        if state.n_results >= self.policy.min_results:
            state = self._check(state, batch_id)
        self._files.publish_json(self._decision_path(batch_id), asdict(state))

    def _decision_path(self, batch_id: int) -> str:
        return f"{self.folder}/decisions/{batch_id}.json"

    def _serving_before(self, batch_id: int) -> _ServingState:
        if batch_id == 0 and not self._files.exists(self._decision_path(-1)):
            initial_state = _ServingState(
                self.store.release_name(self.store.resolve(self.profile.store))
            )
            self._files.publish_json(self._decision_path(-1), asdict(initial_state))
        return _ServingState(**self._files.read_json(self._decision_path(batch_id - 1)))

    def _forest(self, model_path: str) -> Forest:
        if model_path not in self._loaded:
            self._loaded = {model_path: self.store.load(model_path)}
        return self._loaded[model_path]

    def _error(self, forest: Forest) -> Column:
        return prediction(forest, map_model_inputs(self.features)) - col("actual_price")

    def _newest_hours(self, is_unchecked: Column) -> tuple[Column, float] | None:
        """Return a filter and RMSE for the latest hours of unchecked results, or None if too few have timestamps."""
        hour = floor(unix_seconds("record_ts") / 3600)
        error = col("predicted_price") - col("actual_price")
        timestamped_df = self.scored.read().filter(is_unchecked & hour.isNotNull())
        hourly_df = timestamped_df.groupBy(hour.alias("hour")).agg(
            F.count("*").alias("n"), F.sum(error * error).alias("squared")
        )
        latest_hours = hourly_df.orderBy(desc("hour")).take(
            max(self.policy.recent_hours, self.policy.min_results)
        )
        first_hour = None
        count = 0
        squared_error_sum = 0.0
        for row in latest_hours:
            if (
                count >= self.policy.min_results
                and row.hour <= latest_hours[0].hour - self.policy.recent_hours
            ):
                break
            first_hour = row.hour
            count = count + row.n
            squared_error_sum = squared_error_sum + (row.squared or 0.0)
        if count < self.policy.min_results:
            return None
        return is_unchecked & coalesce(hour >= first_hour, lit(False)), math.sqrt(
            squared_error_sum / count
        )

    def _check(self, state: _ServingState, batch_id: int) -> _ServingState:
        is_unchecked = col("batch_id") >= state.since_batch
        overall_rmse = math.sqrt(state.squared_errors / state.n_results)
        baseline_rmse = state.usual_rmse
        if baseline_rmse is None:
            (base_rows_rmse,) = self.base_rows.agg(
                rmse(self._error(self._forest(state.model_path)))
            ).first()
            baseline_rmse = overall_rmse if base_rows_rmse is None else base_rows_rmse
        eval_filter, live_rmse = self._newest_hours(is_unchecked) or (
            is_unchecked,
            overall_rmse,
        )
        if live_rmse <= self.policy.tolerance * baseline_rmse < overall_rmse:
            eval_filter = is_unchecked
            live_rmse = overall_rmse
        log.info(
            "%s has an RMSE of %.4f; %.4f is usual",
            state.model_path,
            live_rmse,
            baseline_rmse,
        )
        if live_rmse <= self.policy.tolerance * baseline_rmse:
            return _ServingState(state.model_path, batch_id + 1, baseline_rmse)
        promoted = self._retrain(state, eval_filter)
        # If no model is promoted, reset the baseline to the live RMSE; otherwise every check would retrain.
        model_path, new_baseline_rmse = promoted or (state.model_path, live_rmse)
        return _ServingState(model_path, batch_id + 1, new_baseline_rmse)

    def _retrain(
        self, state: _ServingState, eval_filter: Column
    ) -> tuple[str, float] | None:
        """Promote a new model if it lowers holdout RMSE on ``eval_filter`` rows. Return its path and RMSE, or None."""
        training_columns = [*self.features, "actual_price"]
        deduplicated_df = (
            self.scored.read()
            .groupBy(*training_columns)
            .agg(bool_or(eval_filter).alias("is_judged"))
        )
        is_held_out = col("is_judged") & (assign_split(training_columns) == "test")
        with cached(deduplicated_df) as cached_df:
            training_df = self.base_rows.unionByName(
                cached_df.filter(~is_held_out).select(training_columns)
            )
            candidate = fit_forest(
                training_df, self.features, "actual_price", self.policy.settings
            )
            errors = map(
                self._error, (self._forest(state.model_path), candidate.forest)
            )
            old_rmse, new_rmse = (
                cached_df.filter(is_held_out).agg(*map(rmse, errors)).first()
            )
        if new_rmse is None or new_rmse >= old_rmse:
            log.info(
                "The retrained model is no better than %s, and is not used",
                state.model_path,
            )
            return None
        version = self.store.add_version(self.profile.store, candidate.folder)
        self.store.make_current(version)
        self._loaded = {version.model_path: candidate.forest}
        log.info(
            "Switched to %s: held-out RMSE falls from %.4f to %.4f",
            version.model_path,
            old_rmse,
            new_rmse,
        )
        return version.model_path, new_rmse
