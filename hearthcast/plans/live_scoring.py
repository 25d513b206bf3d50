"""Streaming jobs that score the request topics. Each job consumes its topic and returns the output it wrote."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from hearthcast.operators.messages import RESULT_ERRORS, RESULT_PRICES, decode
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.model_store import ModelStore, load_catalog_model
from hearthcast.sources.tables import read_table
from hearthcast.sources.topics import EARLIEST, FolderTopic, open_table_topic
from hearthcast.storage import resolve_job_dir
from hearthcast.streaming.experiments import Experiment
from hearthcast.streaming.learning import OnlineLearner
from hearthcast.streaming.retraining import (
    DEFAULT_POLICY,
    RetrainPolicy,
    RetrainingScorer,
)
from hearthcast.streaming.runs import Schedule
from hearthcast.streaming.scorer import (
    Scorer,
    load_releases,
    with_errors,
    with_prices,
    with_prices_as_of,
)
from hearthcast.streaming.windows import ShadowScoring

TIMED_RUN_SECONDS = 120

# Maximum fraction of the backlog per micro-batch, and the trigger interval, for a throttled scorer.
THROTTLED_BATCH_FRACTION = 0.25
THROTTLED_INTERVAL_SECONDS = 60

# Target number of micro-batches per backlog. Each gives the retraining scorer a chance to switch models.
RETRAINING_BATCHES = 8


def batch_size_for_fraction(topic: FolderTopic, fraction: float) -> int:
    """Return ``fraction`` of the topic's message count, rounded up, with a minimum of 1."""
    return max(1, math.ceil(topic.count() * fraction))


def throttled_schedule(requests: FolderTopic) -> Schedule:
    """Return a rate-limited schedule, so the service still has a large backlog when a release is deployed."""
    return Schedule(
        follow=True,
        interval_seconds=THROTTLED_INTERVAL_SECONDS,
        max_messages=batch_size_for_fraction(requests, THROTTLED_BATCH_FRACTION),
    )


def _create_scorer(
    requests: FolderTopic, job_dir: str, start_at: str = EARLIEST
) -> Scorer:
    return Scorer(
        requests.spark,
        requests,
        FolderTopic(requests.spark, f"{job_dir}/replies"),
        job_dir,
        start_at,
    )


def parse_scored_results(replies: DataFrame) -> DataFrame:
    """Parse the replies to labelled requests into typed columns."""
    numeric_fields = [*RESULT_PRICES, *RESULT_ERRORS]
    return decode(replies, numeric_fields, ["id"]).select(
        "message_id", "id", *numeric_fields
    )


def parse_model_predictions(replies: DataFrame) -> DataFrame:
    """Parse the replies of a launched scorer into ``model_path`` and ``prediction`` columns."""
    reply = from_json("payload", "model_path string, prediction double")
    return replies.select("message_id", inline(array(reply)))


def _score_house_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None, start_at: str
) -> FolderTopic:
    model = load_catalog_model(spark, data_dir, "house/model")
    scorer = _create_scorer(
        open_table_topic(spark, data_dir, "house_requests"),
        resolve_job_dir(spark, out_dir),
        start_at,
    )
    scorer.run(with_prices(model))
    return scorer.replies


def stream_score_houses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_at: str = EARLIEST,
) -> DataFrame:
    """Score each valid house request and reply with its inputs, feature vector and predicted price."""
    fields = [*HOUSE.wire_fields, "prediction"]
    replies = _score_house_requests(spark, data_dir, out_dir, start_at)
    return decode(replies.read(), fields).select("message_id", *fields)


def stream_rejected_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the house requests the scorer rejects, with the reason and payload so the sender can fix them."""
    rejects = _score_house_requests(spark, data_dir, out_dir, EARLIEST).read_rejects()
    return rejects.select("message_id", "sender_id", "reject_reason", "payload")


def stream_score_districts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    local_model_dir: str | None = None,
    console: bool = False,
    seconds: float | None = None,
) -> DataFrame:
    """Score each valid district request and reply with its predicted price and, if it is labelled, the errors.

    Loads the model from the model store, falling back to the copy in ``local_model_dir``.
    """
    model = ModelStore(spark, catalog_dir=data_dir).load_first(
        "district/model", local_copy=local_model_dir
    )
    scorer = _create_scorer(
        open_table_topic(spark, data_dir, "district_requests"),
        resolve_job_dir(spark, out_dir),
    )
    scorer.run(with_errors(model), Schedule(seconds=seconds), console)
    return parse_scored_results(scorer.replies.read())


def timed_scoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seconds: float = TIMED_RUN_SECONDS,
) -> DataFrame:
    """Score district requests until the timeout or the end of the backlog. The next run resumes from there."""
    return stream_score_districts(spark, data_dir, out_dir, seconds=seconds)


def launch_scoring_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deploy the house model that the store resolves for serving, then redeploy while requests are pending.

    The second launch stops the first scorer after a committed micro-batch and resumes from there.
    """
    job_dir = resolve_job_dir(spark, out_dir)
    store = ModelStore(spark, f"{job_dir}/store", data_dir)
    scorer = _create_scorer(
        open_table_topic(spark, data_dir, "house_requests"), job_dir
    )
    first_run = scorer.launch(
        store, HOUSE.store, throttled_schedule(scorer.requests), HOUSE.wire_fields
    )
    try:
        first_run.wait_until(lambda: first_run.query.lastProgress)
        scorer.launch(store, HOUSE.store, wire_fields=HOUSE.wire_fields).finish()
    finally:
        first_run.stop()
    return parse_model_predictions(scorer.replies.read())


def stream_model_rollover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each house request with the latest model version as of its event time, even if it arrives late."""
    releases = load_releases(ModelStore(spark, catalog_dir=data_dir), HOUSE.store)
    scorer = _create_scorer(
        open_table_topic(spark, data_dir, "house_requests"),
        resolve_job_dir(spark, out_dir),
    )
    scorer.run(with_prices_as_of(releases))
    return parse_model_predictions(scorer.replies.read())


def stream_shadow_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidate: str = "district/models/version_3",
) -> DataFrame:
    """Compare a candidate with the current district model on live requests, in hourly windows."""
    store = ModelStore(spark, catalog_dir=data_dir)
    models = store.load_all(
        [store.find("district/model_current"), store.find(candidate)]
    )
    shadow_scorer = ShadowScoring(spark, resolve_job_dir(spark, out_dir), *models)
    shadow_scorer.run(open_table_topic(spark, data_dir, "district_requests"))
    return shadow_scorer.windows()


def stream_ab_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidate: str = "district/models/version_3",
) -> DataFrame:
    """Assign each sender to the current district model or a candidate, and measure the difference in error."""
    store = ModelStore(spark, catalog_dir=data_dir)
    paths = ["district/model_current", candidate]
    models = dict(zip(paths, store.load_all([store.find(path) for path in paths])))
    experiment = Experiment(
        open_table_topic(spark, data_dir, "district_requests"),
        resolve_job_dir(spark, out_dir),
        models,
    )
    experiment.run()
    return experiment.results()


def stream_online_learning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a price model incrementally on labelled requests, and compare it with the forest on each new hour."""
    learner = OnlineLearner(
        spark,
        resolve_job_dir(spark, out_dir),
        load_catalog_model(spark, data_dir, "district/model"),
    )
    learner.run(open_table_topic(spark, data_dir, "district_requests"))
    return learner.comparison()


def stream_auto_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetrainPolicy = DEFAULT_POLICY,
    n_batches: int = RETRAINING_BATCHES,
) -> DataFrame:
    """Score the labelled requests, retraining and switching models between micro-batches when the error grows.

    Returns each request's prediction and the model that made it. No model scores a request it was trained on.
    """
    job_dir = resolve_job_dir(spark, out_dir)
    store = ModelStore(spark, f"{job_dir}/store", data_dir)
    scorer = RetrainingScorer(
        spark,
        job_dir,
        store,
        DISTRICT,
        read_table(spark, data_dir, DISTRICT.table),
        policy,
    )
    requests = open_table_topic(spark, data_dir, "district_requests")
    # Enforce a minimum batch size so that a few invalid requests still leave enough results to evaluate.
    batch_size = max(
        2 * policy.min_results, batch_size_for_fraction(requests, 1 / n_batches)
    )
    scorer.run(requests, schedule=Schedule(max_messages=batch_size))
    error = (col("predicted_price") - col("actual_price")).alias("error")
    return scorer.scored.read().select(
        "message_id", "record_ts", "model_path", *RESULT_PRICES, error
    )
