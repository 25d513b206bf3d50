"""Training, validating and saving price models."""

import hashlib
import logging
import operator
from contextlib import suppress
from dataclasses import asdict
from functools import reduce
from itertools import product
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthcast.functions.metrics import regression_metrics
from hearthcast.functions.times import utc_day
from hearthcast.models.fitting import DEFAULT_SETTINGS, ForestSettings, fit_forest
from hearthcast.models.forest import predict_with_selected_forest
from hearthcast.models.scoring import map_model_inputs, score
from hearthcast.models.training import train_and_evaluate, train_on_folder
from hearthcast.operators.columns import Untrainable, assign_column_roles
from hearthcast.operators.csv_lines import describe_folder_tables
from hearthcast.operators.frames import create_small_df
from hearthcast.operators.messages import filter_labelled_requests
from hearthcast.operators.splits import assign_fold, assign_split
from hearthcast.parallel import run_concurrently
from hearthcast.profiles import DISTRICT, HOUSE, DatasetProfile
from hearthcast.sources.model_files import copy_model, load_model
from hearthcast.sources.model_store import ModelStore
from hearthcast.sources.tables import read_balanced, read_table, read_uploaded_lines
from hearthcast.storage import Files, resolve_job_dir, materialize, temporary_folders

log = logging.getLogger(__name__)

MIN_FOLDER_ROWS = 10
FOLDS = 5
TUNING_GRID = [
    ForestSettings(num_trees, max_depth)
    for num_trees, max_depth in product((20, 100), (5, 10))
]


def select_training_examples(table: DataFrame, profile: DatasetProfile) -> DataFrame:
    """Select the key, features (aliased to their wire names) and label from a table's usable rows."""
    return profile.usable(table).select(
        profile.key, *profile.as_wire_fields(), profile.label
    )


def train_on_csv(
    lines: DataFrame, model_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the combined CSV files, save the model to ``model_dir``, and return a one-row report."""
    with temporary_folders(lines.sparkSession):
        table = describe_folder_tables(lines.withColumn("folder", lit("all"))).get(
            "all"
        )
        if table is None:
            raise Untrainable("too_few_rows", "no file has a header")
        roles = assign_column_roles(table.names, table.numeric, allow_text_label=True)
        run = train_on_folder(table, roles, model_dir, settings)
    report = {
        "label_source": roles.label,
        "features": ",".join(roles.features),
        "n_rows": table.n_lines,
    }
    return create_small_df(
        lines.sparkSession,
        [report | run.figures()],
        "label_source string, features string, n_rows long, n_usable long, n_train long, n_test long, "
        "rmse double, mae double, r2 double",
    )


def train_house_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the files uploaded to ``train``, save the model, and report its test metrics."""
    return train_on_csv(
        read_uploaded_lines(spark, data_dir, "train"),
        f"{resolve_job_dir(spark, out_dir)}/model",
    )


def _safe_path_name(folder: str, limit: int = 150) -> str:
    """Return a unique, filesystem-safe directory name for ``folder``."""
    name = f"folder={quote(folder, safe='')}"
    return (
        name
        if len(name) <= limit
        else f"{name[:limit]}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    )


def train_every_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one model per uploaded folder, reporting the reason wherever training is not possible.

    The exception for each ``failed`` folder is logged and published in ``models.failures.json``.
    """
    lines = read_uploaded_lines(spark, data_dir)
    models_dir = f"{resolve_job_dir(spark, out_dir)}/models"
    tables = describe_folder_tables(lines)

    def try_train_folder(folder: str) -> dict:
        try:
            roles = assign_column_roles(tables[folder].names, tables[folder].numeric)
            run = train_on_folder(
                tables[folder],
                roles,
                f"{models_dir}/{_safe_path_name(folder)}",
                min_rows=MIN_FOLDER_ROWS,
            )
        except Untrainable as exc:
            log.warning("Folder %r is not trained on: %s", folder, exc)
            return {"folder": folder, "status": exc.status}
        except Exception as exc:
            log.exception(
                "Training on folder %r failed; going on with the others", folder
            )
            return {
                "folder": folder,
                "status": "failed",
                "cause": f"{type(exc).__name__}: {exc}",
            }
        return {
            "folder": folder,
            "status": "trained",
            "n_features": len(roles.features),
            **run.figures(),
        }

    folders_by_size = sorted(tables, key=lambda folder: -tables[folder].n_lines)
    schema = "folder string, status string, n_features int, n_usable long, r2 double"
    results = run_concurrently(spark, try_train_folder, folders_by_size)
    failures = {
        result["folder"]: result["cause"] for result in results if "cause" in result
    }
    with suppress(OSError, Py4JJavaError):
        # Best effort: a storage error that broke training may also break this write. The failures are already logged.
        Files(spark).publish_json(f"{models_dir}.failures.json", failures)
    results_df = create_small_df(spark, results, schema)
    # A folder with only blank lines has no header, and therefore no label.
    return (
        lines.select("folder")
        .distinct()
        .join(results_df, "folder", "left")
        .fillna({"status": "label_not_numeric"})
    )


def train_district_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the district model, and return the saved model's prediction for every usable row."""
    examples = select_training_examples(
        read_balanced(spark, data_dir, DISTRICT.table), DISTRICT
    )
    with_split = examples.withColumn("subset", assign_split([DISTRICT.key]))
    model_dir = f"{resolve_job_dir(spark, out_dir)}/model"
    with temporary_folders(spark):
        run = train_and_evaluate(
            with_split, DISTRICT.wire_fields, DISTRICT.label, col("subset") == "test"
        )
        copy_model(spark, run.model.folder, model_dir)
    return score(with_split, load_model(spark, model_dir)).select(
        DISTRICT.key, "subset", DISTRICT.label, "prediction"
    )


def save_model_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a new house model as the store's next version, and return its predictions before and after reloading."""
    examples = select_training_examples(
        read_balanced(spark, data_dir, HOUSE.table), HOUSE
    )
    fitted = fit_forest(
        examples.filter(assign_split([HOUSE.key]) == "train"),
        HOUSE.wire_fields,
        HOUSE.label,
    )
    store = ModelStore(spark, f"{resolve_job_dir(spark, out_dir)}/store", data_dir)
    saved = store.add_version(HOUSE.store, fitted.folder)
    scored = fitted.pipeline.transform(
        score(examples, store.load(saved.model_path), name="reloaded_prediction")
    )
    version = lit(saved.version).cast("int").alias("version")
    return scored.select(
        HOUSE.key, HOUSE.label, version, "prediction", "reloaded_prediction"
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold prediction for each district."""
    examples = select_training_examples(
        read_balanced(spark, data_dir, DISTRICT.table), DISTRICT
    )
    with_fold = materialize(
        examples.withColumn("fold", assign_fold([DISTRICT.key], FOLDS))
    )

    def fit_excluding_fold(fold: int):
        with temporary_folders(spark):
            return fit_forest(
                with_fold.filter(col("fold") != fold),
                DISTRICT.wire_fields,
                DISTRICT.label,
            ).forest

    forests = run_concurrently(spark, fit_excluding_fold, range(1, FOLDS + 1))
    oof_prediction = predict_with_selected_forest(
        forests, col("fold") - 1, map_model_inputs(DISTRICT.wire_fields)
    )
    scored = materialize(
        with_fold.select(
            DISTRICT.key, DISTRICT.label, "fold", oof_prediction.alias("prediction")
        )
    )
    for row in (
        scored.rollup("fold")
        .agg(*regression_metrics(col("prediction"), col(DISTRICT.label)))
        .collect()
    ):
        log.info(
            "Fold %s: RMSE %s, MAE %s, R2 %s",
            row.fold or "all",
            row.rmse,
            row.mae,
            row.r2,
        )
    return scored


def tune_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid-search tree count and depth against the same held-out listings, and save the best model."""
    examples = select_training_examples(read_table(spark, data_dir, HOUSE.table), HOUSE)
    is_test = assign_split([HOUSE.key]) == "test"

    def run_trial(settings: ForestSettings):
        return settings, train_and_evaluate(
            examples, HOUSE.wire_fields, HOUSE.label, is_test, settings
        )

    runs = dict(run_concurrently(spark, run_trial, reversed(TUNING_GRID)))
    best = min(
        TUNING_GRID,
        key=lambda settings: (
            runs[settings].rmse or 0.0,
            settings.num_trees,
            settings.max_depth,
        ),
    )
    job_dir = resolve_job_dir(spark, out_dir)
    copy_model(spark, runs[best].model.folder, f"{job_dir}/model")
    Files(spark).write_json(
        f"{job_dir}/model/_tuning.json", asdict(best) | runs[best].figures()
    )
    return create_small_df(
        spark,
        [
            asdict(settings) | runs[settings].figures() | {"best": settings == best}
            for settings in TUNING_GRID
        ],
        "num_trees int, max_depth int, n_usable long, n_test long, rmse double, mae double, r2 double, best boolean",
    )


def append_new_rows(df: DataFrame, path: str) -> DataFrame:
    """Append rows missing from the table at ``path`` and return the full table. ``df`` must be deduplicated."""
    spark = df.sparkSession
    if Files(spark).count_children(path):
        existing = spark.read.schema(df.schema).parquet(path)
        join_condition = reduce(
            operator.and_, [df[name].eqNullSafe(existing[name]) for name in df.columns]
        )
        df = df.join(existing, join_condition, "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def retrain_with_recent_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain on the districts and labelled requests, then compare with the served model on the held-out last day."""
    job_dir = resolve_job_dir(spark, out_dir)
    features = DISTRICT.wire_fields
    store = ModelStore(spark, f"{job_dir}/store", data_dir)
    served_model = store.load("district/model")
    requests = filter_labelled_requests(
        read_balanced(spark, data_dir, "district_requests"), features
    )
    labelled = materialize(
        requests.select(
            "message_id", utc_day("record_ts").alias("day"), *features, "actual_price"
        )
    )
    test_day = lit(labelled.agg(F.max("day")).first()[0]).cast("date")

    train_requests = labelled.filter(col("day") < test_day).select(
        *features, col("actual_price").alias(DISTRICT.label)
    )
    districts = select_training_examples(
        read_table(spark, data_dir, DISTRICT.table), DISTRICT
    )
    examples = append_new_rows(
        districts.unionByName(train_requests.distinct(), allowMissingColumns=True),
        f"{job_dir}/training",
    )
    retrained = fit_forest(examples, features, DISTRICT.label)
    store.add_version(DISTRICT.store, retrained.folder)

    baseline = score(
        labelled.filter(col("day") == test_day), served_model, name="old_prediction"
    )
    comparison = score(baseline, retrained.forest, name="new_prediction")
    return comparison.select(
        "message_id", "actual_price", "old_prediction", "new_prediction"
    )
