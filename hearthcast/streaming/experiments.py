"""A/B testing on live traffic: assign each sender to one of two models and compare their prediction errors.

The sender is the unit of randomization, so errors are compared per sender rather than per request. A sender with
a tenth of the traffic counts once, and the standard error accounts for correlation among its requests.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from hearthcast.models.forest import Forest, predict_with_selected_forest
from hearthcast.models.scoring import map_model_inputs
from hearthcast.operators.messages import decode
from hearthcast.operators.splits import SEED, draw
from hearthcast.sources.topics import FolderTopic, Topic
from hearthcast.storage import Files
from hearthcast.streaming.runs import UNTIL_DRAINED, Schedule, StreamJob
from hearthcast.streaming.scorer import ScoringFunction, Scorer, replies
from hearthcast.streaming.tables import BatchTable, get_latest_rows

log = logging.getLogger(__name__)

ARMS = ("A", "B")


def assign_arm(sender: Column | str, seed: int = SEED) -> Column:
    """Deterministically assign a sender to arm 0 or 1. Assignments are stable and need no lookup table."""
    return pmod(draw([sender], "arm", seed), lit(len(ARMS))).cast("int")


def with_prices_by_arm(
    models: Mapping[str, Forest], seed: int = SEED
) -> ScoringFunction:
    """Build a function that scores labelled requests by sender arm. ``models`` maps paths to models, A then B."""
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.feature_names)
    )
    required = [*features, "actual_price"]
    arm_index = assign_arm("sender_id", seed)
    reply_fields = {
        "arm": lit(list(ARMS))[arm_index],
        "model_path": lit(list(models))[arm_index],
        "actual_price": col("actual_price"),
        "prediction": predict_with_selected_forest(
            list(models.values()), arm_index, map_model_inputs(features)
        ),
    }

    def score_requests(requests: DataFrame) -> DataFrame:
        reason = coalesce("reject_reason", when(col("sender_id").isNull(), "no_sender"))
        return replies(
            decode(requests, required, required=required).withColumn(
                "reject_reason", reason
            ),
            reply_fields,
        )

    return score_requests


def compare_arms(sender_metrics: DataFrame) -> dict:
    """Return each arm's sender count and mean ``mae``, the ``difference`` (B - A) and its Welch ``std_error``.

    The last two are null if either arm has fewer than two senders.
    """
    mae_a, mae_b = (when(col("arm") == arm, col("mae")) for arm in ARMS)
    std_error = sqrt(
        try_divide(var_samp(mae_a), count(mae_a))
        + try_divide(var_samp(mae_b), count(mae_b))
    )
    arm_stats = [
        struct(count(mae).alias("n_senders"), avg(mae).alias("mae"))
        for mae in (mae_a, mae_b)
    ]
    summary = sender_metrics.agg(
        *(stats.alias(arm) for arm, stats in zip(ARMS, arm_stats)),
        when(std_error.isNotNull(), avg(mae_b) - avg(mae_a)).alias("difference"),
        std_error.alias("std_error"),
    )
    return summary.first().asDict(recursive=True)


class ArmComparison(StreamJob):
    """Keeps each sender's error in Spark's state store, and publishes the comparison as ``comparison.json``."""

    output_mode = "update"
    rereads_batch = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{folder}/senders",
            "sender_id long, arm string, n_requests long, mae double",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        reply = from_json(
            "payload", "arm string, actual_price double, prediction double"
        )
        by_sender = messages.select("sender_id", inline(array(reply))).groupBy(
            "sender_id", "arm"
        )
        abs_error = F.abs(col("prediction") - col("actual_price"))
        return by_sender.agg(
            count("*").alias("n_requests"), avg(abs_error).alias("mae")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch)
        comparison = compare_arms(self.senders())
        Files(self.spark).publish_json(f"{self.folder}/comparison.json", comparison)
        log.info(
            "B's error differs from A's by %(difference)s, with a standard error of %(std_error)s",
            comparison,
        )

    def senders(self) -> DataFrame:
        return get_latest_rows(self.table.read(), "sender_id")


class Experiment:
    """Runs two streams: a scorer that writes per-arm predictions to ``replies``, and a comparison that reads them."""

    def __init__(
        self,
        requests: Topic,
        folder: str,
        models: Mapping[str, Forest],
        seed: int = SEED,
    ):
        if len(models) != len(ARMS):
            raise ValueError(
                f"An experiment compares {len(ARMS)} different models, not {list(models)}."
            )
        self.answer = with_prices_by_arm(models, seed)
        self.replies = FolderTopic(requests.spark, f"{folder}/replies")
        self.scorer = Scorer(requests.spark, requests, self.replies, f"{folder}/scorer")
        self.comparison = ArmComparison(requests.spark, folder)

    def run(self, schedule: Schedule = UNTIL_DRAINED) -> None:
        """Run the comparison alongside the scorer, then process any remaining replies after the scorer stops."""
        scorer_run = self.scorer.start(self.answer, schedule)
        try:
            # A concurrent comparison is unnecessary if the scorer finishes after one micro-batch.
            scorer_run.wait_until(lambda: scorer_run.n_batches > (not schedule.follow))
            if not scorer_run.outcome:
                comparison_run = self.comparison.start(
                    self.replies, schedule=Schedule(follow=True)
                )
                try:
                    comparison_run.wait_until(lambda: scorer_run.outcome)
                finally:
                    comparison_run.stop()
        finally:
            scorer_run.stop()
        self.comparison.run(self.replies)

    def results(self) -> DataFrame:
        """Return each sender's ``arm``, ``n_requests`` and ``mae`` with the overall ``difference`` and ``std_error``."""
        metrics = self.comparison.senders()
        summary = compare_arms(metrics)
        return metrics.withColumns(
            {
                name: lit(summary[name]).cast("double")
                for name in ("difference", "std_error")
            }
        )
