"""Streaming scoring service that reads a request topic and writes to a reply topic.

Scoring is stateless and needs no shuffle. An invalid request is routed to the reply topic's reject
output with its original payload and a reject reason; it never fails the stream.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, unix_millis, when

from hearthcast.functions.json_text import to_json_object
from hearthcast.functions.metrics import signed_errors
from hearthcast.functions.numbers import bucket_index
from hearthcast.models.forest import Forest, predict_with_selected_forest, prediction
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.frames import literal_array
from hearthcast.operators.messages import decode, is_accepted
from hearthcast.sources.model_store import LEGACY_MODEL_PATH, ModelStore, SavedModel
from hearthcast.sources.topics import EARLIEST, ENVELOPE_COLUMNS, Topic
from hearthcast.streaming.launches import GRACE_SECONDS, Launches, Status
from hearthcast.streaming.runs import UNTIL_DRAINED, Run, Schedule

log = logging.getLogger(__name__)

ScoringFunction = Callable[[DataFrame], DataFrame]


def replies(decoded_df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Build replies with ``fields`` serialized as the JSON payload. Rejected requests keep their original payload."""
    payload = when(is_accepted(), to_json_object(fields)).otherwise(col("payload"))
    return decoded_df.withColumn("payload", payload).select(
        *ENVELOPE_COLUMNS, "reject_reason"
    )


def with_prices(forest: Forest, **labels: str | int) -> ScoringFunction:
    """Return a scoring function that emits the inputs, ``features`` vector, ``prediction`` and constant ``labels``."""
    inputs = map_model_inputs(forest.feature_names)
    fields = {
        **inputs,
        "features": array(*inputs.values()),
        "prediction": prediction(forest, inputs),
    }
    fields |= {name: lit(value) for name, value in labels.items()}
    return lambda requests_df: replies(
        decode(requests_df, list(inputs), required=list(inputs)), fields
    )


def with_errors(forest: Forest) -> ScoringFunction:
    """Return a scoring function for labelled requests that emits ``id``, both prices and the signed errors."""
    features = list(forest.feature_names)
    actual = col("actual_price")
    predicted = col("predicted_price")
    fields = {"id": col("id"), "actual_price": actual, "predicted_price": predicted}

    def score_requests(requests_df: DataFrame) -> DataFrame:
        decoded_df = decode(
            requests_df, [*features, "actual_price"], ["id"], required=features
        )
        scored_df = decoded_df.withColumn(
            "predicted_price", prediction(forest, map_model_inputs(features))
        )
        return replies(scored_df, fields | signed_errors(predicted, actual))

    return score_requests


@dataclass(frozen=True)
class Release:
    model_path: str
    since_ms: int
    forest: Forest


def load_releases(store: ModelStore, name: str) -> list[Release]:
    """Load a store's legacy model, followed by its complete versions ordered by save time."""
    versions = [
        model for model in store.complete_models(name) if model.version is not None
    ]
    models = [
        store.find(f"{name}/{LEGACY_MODEL_PATH}"),
        *sorted(versions, key=lambda model: (model.saved_ms, model.recency)),
    ]
    return [
        Release(model.model_path, model.saved_ms, forest)
        for model, forest in zip(models, store.load_all(models))
    ]


def with_prices_as_of(releases: Sequence[Release]) -> ScoringFunction:
    """Return a scoring function that uses the latest release as of each request's event time, or else the first."""
    features = list(releases[0].forest.feature_names)
    inputs = map_model_inputs(features)
    # Timestamps are integer milliseconds, so ``>= since_ms`` is equivalent to ``> since_ms - 1``.
    release_index = bucket_index(
        "_ms", [release.since_ms - 1 for release in releases[1:]]
    )
    fields = {
        **inputs,
        "prediction": predict_with_selected_forest(
            [release.forest for release in releases], release_index, inputs
        ),
        "model_path": literal_array(
            [release.model_path for release in releases], "string"
        )[release_index],
    }

    def score_requests(requests_df: DataFrame) -> DataFrame:
        decoded_df = decode(requests_df, features, required=features)
        return replies(decoded_df.withColumn("_ms", unix_millis("record_ts")), fields)

    return score_requests


class Scorer:
    """Scores a request topic into a reply topic. Its checkpoint in ``folder`` survives restarts and model changes.

    Only one scorer runs per folder at a time. Any process with access to the folder can discover and
    stop it.
    """

    def __init__(
        self,
        spark: SparkSession,
        requests: Topic,
        replies: Topic,
        folder: str,
        start_at: str = EARLIEST,
    ):
        self.spark = spark
        self.requests = requests
        self.replies = replies
        self.folder = folder
        self.start_at = start_at
        self.launches = Launches(spark, folder)

    def start(
        self, score_fn: ScoringFunction, schedule: Schedule = UNTIL_DRAINED
    ) -> Run:
        """Resume from the checkpoint and return once the query has started. Fails if another scorer is running."""
        return self._start(lambda launch_id: score_fn, schedule)

    def _start(
        self,
        make_score_fn: Callable[[int], ScoringFunction],
        schedule: Schedule,
        model_path: str | None = None,
    ) -> Run:
        # Opening the topic may require a scan, which must not count against the lease.
        requests_df = schedule.stream(self.requests, self.folder, self.start_at)
        lease = self.launches.claim(model_path)
        try:
            writer = self.replies.writer(
                make_score_fn(lease.launch)(requests_df)
            ).queryName(f"scorer of {self.folder}")
            run = Run(writer, [requests_df], self.folder, schedule, watch=lease.watch)
        except BaseException:
            lease.give_up()
            raise
        run.confirm_started()
        return run

    def stop(self, grace_seconds: float = GRACE_SECONDS) -> Status | None:
        """Stop this folder's scorer, if running. A micro-batch that exceeds the grace period is replayed later."""
        return self.launches.stop(grace_seconds)

    def run(
        self,
        score_fn: ScoringFunction,
        schedule: Schedule = UNTIL_DRAINED,
        console: bool = False,
    ) -> None:
        """Score until the schedule ends. With ``console``, also print the replies as they are written."""
        run = self.start(score_fn, schedule)
        console_run = (
            self._echo(Schedule(follow=True)) if console and schedule.follow else None
        )
        try:
            run.finish()
        finally:
            if console_run:
                console_run.stop()
        if console:
            self._echo(UNTIL_DRAINED).finish()

    def _echo(self, schedule: Schedule) -> Run:
        replies_df = schedule.stream(self.replies, f"{self.folder}/console")
        writer = (
            replies_df.select("payload")
            .writeStream.format("console")
            .option("truncate", False)
        )
        return Run(writer, [replies_df], f"{self.folder}/console", schedule)

    def deploy(
        self,
        store: ModelStore,
        model: SavedModel,
        schedule: Schedule = UNTIL_DRAINED,
        wire_fields: Sequence[str] | None = None,
    ) -> Run:
        """Replace the running scorer with one serving ``model``. Replies include the model path and launch id.

        A model trained with different feature names is mapped to ``wire_fields`` by position. It is loaded
        and mapped first, so an incompatible model leaves the existing scorer running. If the store is
        writable, a versioned model is also promoted to be its current model.
        """
        forest, model_path = store.load_all([model])[0], store.release_name(model)
        if wire_fields and set(forest.feature_names) != set(wire_fields):
            forest = forest.renamed(wire_fields)
        if model.version is not None and store.root:
            store.make_current(model)
        self.stop()
        run = self._start(
            lambda launch_id: with_prices(
                forest, model_path=model_path, launch=launch_id
            ),
            schedule,
            model_path,
        )
        log.info("The scorer of %s is running with %s", self.folder, model_path)
        return run

    def launch(
        self,
        store: ModelStore,
        name: str,
        schedule: Schedule = UNTIL_DRAINED,
        wire_fields: Sequence[str] | None = None,
    ) -> Run:
        """Resolve and deploy the serving model for store ``name``."""
        return self.deploy(store, store.resolve(name), schedule, wire_fields)
