"""Release a model and launch the scoring service with it. The two steps share only the model store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, substring_index

from hearthcast.models.fitting import DEFAULT_SETTINGS, ForestSettings
from hearthcast.models.training import train_on_folder
from hearthcast.operators.columns import ColumnRoles, Untrainable, clean_names
from hearthcast.operators.csv_lines import describe_folder_tables
from hearthcast.plans.live_scoring import throttled_schedule, parse_model_predictions
from hearthcast.profiles import HOUSE, DatasetProfile
from hearthcast.sources.model_store import VERSION_PREFIX, ModelStore, SavedModel
from hearthcast.sources.tables import read_uploaded_lines
from hearthcast.sources.topics import FolderTopic, open_table_topic
from hearthcast.storage import resolve_job_dir, new_shared_path, temporary_folders
from hearthcast.streaming.runs import UNTIL_DRAINED, Schedule
from hearthcast.streaming.scorer import Scorer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Service:
    """Scoring service for one dataset profile, backed by a model store."""

    store: ModelStore
    profile: DatasetProfile

    def release(
        self, lines_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> SavedModel:
        """Train a model on CSV lines (the profile's features, then the price) and promote it to the current version."""
        spark = self.store.spark
        n_columns = len(self.profile.wire_fields) + 1
        with temporary_folders(spark):
            table = describe_folder_tables(
                lines_df.withColumn("folder", lit("all"))
            ).get("all")
            if table is None:
                raise Untrainable("too_few_rows", "no file has a header")
            column_names = clean_names(table.names)
            if len(column_names) != n_columns:
                raise ValueError(
                    f"The columns {column_names} cannot stand for {self.profile.wire_fields} and a price."
                )
            staging_path = f"{new_shared_path(spark, 'release')}/model"
            train_on_folder(
                table,
                ColumnRoles(
                    column_names[-1],
                    column_names[:-1],
                    dict(zip(column_names, range(n_columns))),
                ),
                staging_path,
                settings,
            )
            version = self.store.add_version(self.profile.store, staging_path)
        self.store.make_current(version)
        return version

    def launch(
        self,
        scorer: Scorer,
        schedule: Schedule = UNTIL_DRAINED,
        model_path: str | None = None,
    ) -> None:
        """Score requests with ``model_path`` (default: the store's serving model), replacing any running scorer."""
        model = (
            self.store.find(model_path)
            if model_path
            else self.store.resolve(self.profile.store)
        )
        scorer.deploy(self.store, model, schedule, self.profile.wire_fields).finish()
        if isinstance(scorer.replies, FolderTopic):
            log.info(
                "So far %d requests are answered and %d rejected",
                *scorer.replies.outcomes(),
            )


def train_then_launch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the files uploaded to ``train``, then launch the service, which resolves the model from the store."""
    job_dir = resolve_job_dir(spark, out_dir)

    def create_service() -> Service:
        return Service(ModelStore(spark, f"{job_dir}/store", data_dir), HOUSE)

    create_service().release(read_uploaded_lines(spark, data_dir, "train"), settings)

    service = create_service()
    reply_topic = FolderTopic(spark, f"{job_dir}/replies")
    service.launch(
        Scorer(
            spark,
            open_table_topic(spark, data_dir, "house_requests"),
            reply_topic,
            job_dir,
        )
    )

    release_name = service.store.release_name(service.store.resolve(HOUSE.store))
    rejected_df = reply_topic.read_rejects().select(
        "message_id", lit(release_name).alias("model_path")
    )
    outcomes_df = parse_model_predictions(reply_topic.read()).unionByName(
        rejected_df, allowMissingColumns=True
    )
    version = (
        substring_index("model_path", VERSION_PREFIX, -1).cast("int").alias("version")
    )
    return outcomes_df.select(
        "message_id",
        version,
        col("prediction").isNotNull().alias("answered"),
        "prediction",
    )


def replace_running_scorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_model: str = "house/model",
    new_model: str = "house/models/version_10",
) -> DataFrame:
    """Cut over to a new release while requests are pending, and report which launch scored each request.

    The deployment sees the old scorer only through its progress directory, as if it ran on another machine.
    """
    job_dir = resolve_job_dir(spark, out_dir)

    def create_store_and_scorer() -> tuple[ModelStore, Scorer]:
        request_topic = open_table_topic(spark, data_dir, "house_requests")
        reply_topic = FolderTopic(spark, f"{job_dir}/replies")
        return ModelStore(spark, catalog_dir=data_dir), Scorer(
            spark, request_topic, reply_topic, job_dir
        )

    store, scorer = create_store_and_scorer()
    old_run = scorer.deploy(
        store,
        store.find(old_model),
        throttled_schedule(scorer.requests),
        HOUSE.wire_fields,
    )
    try:
        old_run.wait_until(lambda: old_run.query.lastProgress)
        store, scorer = create_store_and_scorer()
        Service(store, HOUSE).launch(scorer, model_path=new_model)
    finally:
        old_run.stop()
    reply = from_json("payload", "launch int, model_path string, prediction double")
    return scorer.replies.read().select(
        "message_id", "topic_partition", "topic_offset", inline(array(reply))
    )
