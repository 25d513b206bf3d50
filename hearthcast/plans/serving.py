"""Scoring tables and service calls with saved models, and choosing which model to serve."""

import logging
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from hearthcast.functions.formats import dollars_and_cents
from hearthcast.functions.times import utc_day
from hearthcast.models.evaluation import compare_models
from hearthcast.models.forest import Forest
from hearthcast.models.scoring import score
from hearthcast.operators import validation
from hearthcast.operators.frames import with_columns_evaluated_once, create_small_df
from hearthcast.operators.messages import accepted, decode, filter_labelled_requests
from hearthcast.profiles import DISTRICT, DOLLARS_PER_UNIT, HOUSE, SIGNED_FEATURES
from hearthcast.sources.model_files import ModelNotFound
from hearthcast.sources.model_store import (
    CURRENT_MODEL_PATH,
    ModelStore,
    load_catalog_model,
    resolve_served_models,
    model_search_paths,
)
from hearthcast.sources.tables import read_balanced, read_table
from hearthcast.storage import Files, resolve_job_dir, new_shared_path, write_table

log = logging.getLogger(__name__)


def score_houses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the house table and write the result. Rows with an invalid feature get a null prediction."""
    model = load_catalog_model(spark, data_dir, "house/model")
    scored = score(read_balanced(spark, data_dir, HOUSE.table), model, HOUSE.columns)
    return write_table(scored, f"{resolve_job_dir(spark, out_dir)}/houses").select(
        HOUSE.key, HOUSE.label, "prediction"
    )


def _read_distinct_calls(
    spark: SparkSession, data_dir: str, inputs: Column, channel: str | None = None
) -> DataFrame:
    """Read the ``call_id`` and ``inputs`` of each service call, deduplicated by ``call_id``."""
    calls = read_table(spark, data_dir, "service_calls")
    filtered = calls.filter(col("channel") == channel) if channel else calls
    return filtered.select("call_id", inputs.alias("inputs")).dropDuplicates(
        ["call_id"]
    )


def coerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every call's string inputs to doubles and count the invalid values in each input."""
    calls = _read_distinct_calls(spark, data_dir, col("inputs"))
    inputs = calls.select("call_id", posexplode("inputs").alias("position", "texts"))
    coerced = inputs.withColumns(
        validation.coerce_to_doubles(col("texts"), DISTRICT.features)
    )
    n_unusable = sum(isnull(name).cast("int") for name in DISTRICT.features)
    return coerced.select(
        "call_id", "position", *DISTRICT.features, n_unusable.alias("n_unusable")
    )


def predict_batch_calls(calls: DataFrame, model: Forest) -> DataFrame:
    """Explode and score each call's ``inputs``. Any invalid value fails the whole call and sets ``error``."""

    def coerce_input(raw_input: Column) -> Column:
        return struct(
            *[
                value.alias(name)
                for name, value in validation.coerce_to_doubles(
                    raw_input, DISTRICT.features
                ).items()
            ]
        )

    def build_error_message(features: Column, position: Column) -> Column:
        invalid_field = coalesce(
            *[when(features[name].isNull(), name) for name in DISTRICT.features]
        )
        return concat(
            lit("Input "),
            position.cast("string"),
            lit(" has no number for "),
            invalid_field,
            lit("."),
        )

    coerced = with_columns_evaluated_once(
        calls, {"numbers": transform("inputs", coerce_input)}
    )
    validated = with_columns_evaluated_once(
        coerced,
        {"error": get(array_compact(transform("numbers", build_error_message)), 0)},
    )
    inputs = validated.select(
        "call_id", "error", posexplode("numbers").alias("position", "input")
    )
    scored = score(
        inputs.select("call_id", "error", "position", "input.*"),
        model,
        DISTRICT.columns,
    )
    success = col("error").isNull()
    price = when(success, col("prediction"))
    return scored.select(
        "call_id",
        "position",
        success.alias("success"),
        price.alias("predicted_price"),
        "error",
    )


def score_batch_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    local_model_dir: str | None = None,
) -> DataFrame:
    """Score the batch calls and write the responses, including the error message of each failed call.

    Loads the model from ``model_dir``, falling back to the model store and then to ``local_model_dir``.
    """
    model = ModelStore(spark, catalog_dir=data_dir).load_first(
        "district/model", model_dir, local_model_dir
    )
    responses = predict_batch_calls(
        _read_distinct_calls(spark, data_dir, col("inputs"), "batch"), model
    )
    return write_table(responses, f"{resolve_job_dir(spark, out_dir)}/answers").drop(
        "error"
    )


def score_through_outage(
    spark: SparkSession, data_dir: str, local_model_dir: str | None = None
) -> DataFrame:
    """Run a failover drill: score all calls with the model in shared storage, then with the local fallback.

    The drill takes its own working copy of the store offline, so the service sees a real outage.
    ``local_model_dir`` holds the driver's local copy of the model; executors never access it.
    """
    catalog = ModelStore(spark, catalog_dir=data_dir)
    served_path = f"{DISTRICT.store}/{CURRENT_MODEL_PATH}"
    drill_dir = new_shared_path(spark, "drill")
    calls = _read_distinct_calls(spark, data_dir, col("inputs"))
    catalog.copy_to(catalog.find(served_path), f"{drill_dir}/store/{served_path}")
    inputs = calls.select("call_id", posexplode("inputs").alias("position", "texts"))
    coerced = inputs.withColumns(
        validation.coerce_to_doubles(col("texts"), DISTRICT.features)
    )

    def score_phase(phase: str, local_copy: str) -> DataFrame:
        source, model = ModelStore(spark, f"{drill_dir}/store").locate(
            served_path, local_copy=local_copy
        )
        scored = score(coerced, model, DISTRICT.columns, "predicted_price")
        return scored.select(
            lit(phase).alias("phase"),
            "call_id",
            "position",
            lit(source).alias("source"),
            "predicted_price",
        )

    with TemporaryDirectory(prefix="hearthcast-") as temp_dir:
        local_copy = local_model_dir or f"{temp_dir}/model"
        catalog.keep_local_copy("district/model", local_copy)
        baseline = score_phase("normal", local_copy)
        Files(spark).rename(f"{drill_dir}/store", f"{drill_dir}/offline")
        return baseline.unionByName(score_phase("outage", local_copy))


def score_form_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score web form calls, returning the price in model units, dollars and text, or the first invalid field."""
    calls = _read_distinct_calls(spark, data_dir, get("inputs", 0), "form")
    coerced = with_columns_evaluated_once(
        calls, validation.coerce_to_doubles(col("inputs"), DISTRICT.features)
    ).drop("inputs")
    validated = coerced.withColumn(
        "bad_field",
        validation.first_invalid_feature(
            validation.validate_features(DISTRICT.features, SIGNED_FEATURES)
        ),
    )
    success = col("bad_field").isNull()
    price = when(success, col("prediction"))
    return score(
        validated,
        load_catalog_model(spark, data_dir, "district/model"),
        DISTRICT.columns,
    ).select(
        "call_id",
        success.alias("success"),
        "bad_field",
        price.alias("predicted_price"),
        (price * DOLLARS_PER_UNIT).alias("predicted_price_usd"),
        dollars_and_cents(price * DOLLARS_PER_UNIT).alias("formatted_price"),
    )


def rescore_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str = "house/models/version_10",
) -> DataFrame:
    """Rescore the logged requests with a newer model. A rerun overwrites only the day partitions it writes."""
    messages = read_balanced(spark, data_dir, "house_predictions")
    logged = accepted(
        decode(messages, [*HOUSE.wire_fields, "prediction"], required=HOUSE.wire_fields)
    )
    rescored = score(
        logged, load_catalog_model(spark, data_dir, model_path), name="new_prediction"
    ).select(
        "message_id",
        utc_day("record_ts").alias("day"),
        col("prediction").alias("logged_prediction"),
        "new_prediction",
        (col("new_prediction") - col("prediction")).alias("price_change"),
    )
    path = f"{resolve_job_dir(spark, out_dir)}/rescored"
    rescored.write.partitionBy("day").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
    return spark.read.schema(rescored.schema).parquet(path).select(rescored.columns)


def resolve_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve which model each store should serve. A selected version becomes current in the working copy."""
    store = ModelStore(spark, f"{resolve_job_dir(spark, out_dir)}/store", data_dir)
    resolved = resolve_served_models(read_table(spark, data_dir, "saved_models"))
    models_by_id = {model.model_id: model for model in store.catalog_entries()}
    for row in resolved.filter(col("source").isin("version", "none")).collect():
        if row.source == "version":
            store.make_current(models_by_id[row.model_id])
        else:
            log.warning("%s", ModelNotFound(model_search_paths(row.store)))
    return resolved


def promote_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate all district models on the labelled requests and promote the best by RMSE in the working copy."""
    store = ModelStore(spark, f"{resolve_job_dir(spark, out_dir)}/store", data_dir)
    models = store.complete_models(DISTRICT.store)
    if not models:
        raise ModelNotFound(model_search_paths(DISTRICT.store))
    requests = filter_labelled_requests(
        read_balanced(spark, data_dir, "district_requests"), DISTRICT.wire_fields
    )
    metrics = compare_models(
        requests, store.load_all(models), DISTRICT.wire_fields, "actual_price"
    ).collect()
    # Models are listed oldest first. Break ties by preferring the current model, then the newest.
    best = min(
        metrics,
        key=lambda row: (
            row.rmse or 0.0,
            models[row.model].model_path != f"{DISTRICT.store}/{CURRENT_MODEL_PATH}",
            -row.model,
        ),
    )
    store.make_current(models[best.model])
    report = [
        row.asDict()
        | {
            "model_path": models[row.model].model_path,
            "n_requests": row.n_rows,
            "best": row is best,
        }
        for row in metrics
    ]
    return create_small_df(
        spark,
        report,
        "model_path string, n_requests long, rmse double, mae double, best boolean",
    )
