"""Tests for random forest models, model persistence and the model store."""

import math
import random
import shutil
from contextlib import suppress
from datetime import timedelta
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, sin

from hearthcast.models import forest as forests
from hearthcast.models.fitting import ForestSettings, fit_forest
from hearthcast.models.forest import Forest
from hearthcast.models.scoring import score
from hearthcast.plans import live_scoring, serving
from hearthcast.profiles import DISTRICT
from hearthcast.sources import model_files
from hearthcast.sources.model_files import ModelNotFound
from hearthcast.sources.model_store import ModelStore
from hearthcast.storage import Files
from tests.statements import BATCH_JOBS, STREAM_JOBS
from tests.support import (
    MONDAY,
    assert_matches_sql,
    read_rows,
    collect_rows,
    write_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=7, max_depth=6)


def random_tree(rng, depth, thresholds):
    """Return a random tree's nodes with the root first and the rest shuffled, so children may precede parents."""
    nodes = []

    def build_subtree(remaining_depth):
        node = {
            "feature_index": -1,
            "threshold": 0.0,
            "mean_price": rng.uniform(-5, 5),
            "children": [],
        }
        nodes.append(node)
        if remaining_depth and rng.random() < 0.85:
            node |= {
                "feature_index": rng.randrange(3),
                "threshold": rng.choice(thresholds),
            }
            node["children"] = [
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            ]
        return node

    root = build_subtree(depth)
    shuffled_nodes = [root, *rng.sample(nodes[1:], len(nodes) - 1)]
    index_by_id = {id(node): index for index, node in enumerate(shuffled_nodes)}
    for node in shuffled_nodes:
        node["left_child"], node["right_child"] = [
            index_by_id[id(child)] for child in node.pop("children")
        ] or (-1, -1)
    return shuffled_nodes


def predict_with_tree(tree, row):
    node = tree[0]
    while node["feature_index"] >= 0:
        node = tree[
            node[
                (
                    "left_child"
                    if row[node["feature_index"]] <= node["threshold"]
                    else "right_child"
                )
            ]
        ]
    return node["mean_price"]


@pytest.mark.parametrize("depth, n_thresholds", [(0, 1), (4, 5), (10, 20), (13, 5000)])
def test_predictions_match_reference_traversal_regardless_of_batch_size(
    depth, n_thresholds
):
    rng = random.Random(6)
    thresholds = [0.0, *(rng.uniform(-3, 3) for _ in range(n_thresholds - 1))]
    trees = [random_tree(rng, depth, thresholds) for _ in range(23)]
    nodes = [
        node | {"tree_id": n, "node": index}
        for n, tree in enumerate(trees)
        for index, node in enumerate(tree)
    ]
    forest = Forest.from_nodes(
        ["a", "b", "c"], pa.Table.from_pylist(rng.sample(nodes, len(nodes)))
    )
    rows = np.array(
        [rng.choices([-0.0, -9.0, 9.0, *thresholds], k=3) for _ in range(600)]
    )

    predicted = forest.predict(rows)
    assert predicted == pytest.approx(
        [np.mean([predict_with_tree(tree, row) for tree in trees]) for row in rows],
        abs=1e-12,
    )
    assert [forest.predict(row[None])[0] for row in rows[:20]] == predicted[
        :20
    ].tolist()
    assert (
        forest.with_inputs(["c", "x", "a", "b"]).predict(rows[:, [2, 2, 0, 1]]).tolist()
        == predicted.tolist()
    )


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(600).select(
        (col("id") % 37).alias("features"), sin("id").alias("Lot (m²)")
    )
    return df.withColumn("cost", col("features") * 2 + col("Lot (m²)") * 10)


@pytest.fixture(scope="module")
def fitted(examples):
    return fit_forest(examples, ["features", "Lot (m²)"], "cost", SMALL_FOREST_SETTINGS)


def test_saved_model_predictions_match_mllib_exactly(spark, examples, fitted, tmp_path):
    model_files.copy_model(spark, fitted.folder, str(tmp_path / "model"))
    scored_df = score(
        examples, model_files.load_model(spark, str(tmp_path / "model")), name="ours"
    )
    rows = collect_rows(
        PipelineModel.load(str(tmp_path / "model"))
        .transform(scored_df)
        .select("ours", "prediction")
    )
    assert [row["ours"] for row in rows] == [row["prediction"] for row in rows]


def test_training_is_independent_of_row_order_and_partitioning(examples, fitted):
    refitted = fit_forest(
        examples.orderBy("cost").repartition(3),
        ["features", "Lot (m²)"],
        "cost",
        SMALL_FOREST_SETTINGS,
    )
    assert refitted.forest.value == pytest.approx(fitted.forest.value)


def test_invalid_inputs_produce_no_prediction(spark, fitted):
    df = spark.createDataFrame(
        [(1.0, 0.5), (None, 0.5), (math.nan, 0.5), (1.0, -math.inf)],
        "x double, y double",
    )
    scored = collect_rows(score(df, fitted.forest, {"features": "x", "Lot (m²)": "y"}))
    assert [row["prediction"] is None for row in scored] == [False, True, True, True]
    with pytest.raises(ValueError, match="lacks the model's inputs"):
        score(df, fitted.forest)


def test_loading_and_scoring_reject_oversized_forest(
    spark, examples, fitted, monkeypatch
):
    monkeypatch.setattr(model_files, "MAX_NODES", 10)
    monkeypatch.setattr(forests, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="too many"):
        model_files.load_model(spark, fitted.folder)
    with pytest.raises(ValueError, match="too many"):
        score(examples, fitted.forest)


def test_overwrite_backs_up_old_model_and_rejects_non_model_directories(
    spark, fitted, tmp_path
):
    for _ in range(2):
        model_files.copy_model(spark, fitted.folder, str(tmp_path / "model"))
    assert len(list(tmp_path.glob("_model.replaced-*/metadata"))) == 1
    (tmp_path / "papers").mkdir()
    (tmp_path / "papers/deed.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        model_files.copy_model(spark, fitted.folder, str(tmp_path / "papers"))


def test_file_store_resolves_current_then_highest_version_then_legacy(
    spark, fitted, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(
        ModelNotFound, match=r"s/model_current, s/models/version_\*, s/model"
    ):
        store.resolve("s")
    resolved_paths = []
    for path in ("s/model", "s/models/version_10", "s/models/version_9"):
        model_files.copy_model(spark, fitted.folder, store.folder(path))
        resolved_paths.append(store.resolve("s").model_path)
    assert resolved_paths == ["s/model", "s/models/version_10", "s/models/version_10"]

    (tmp_path / "s/models/version_11").mkdir()
    assert store.resolve("s").version == 10
    assert store.add_version("s", fitted.folder).version == 12
    store.make_current(store.find("s/models/version_9"))
    current = store.resolve("s")
    assert (current.model_path, store.release_name(current)) == (
        "s/model_current",
        "s/models/version_9",
    )
    assert current.feature_names == ["features", "Lot (m²)"]


def test_resolves_edge_case_catalog_entries(spark, own_tables, tiny_tables, tmp_path):
    paths = [
        "a/models/version_07",
        "a/models/version_7",
        "a/model",
        "b/Model",
        "b/x/model",
        "c",
        "d/model",
    ]
    entries = [
        {
            "model_id": 1 + i,
            "model_path": path,
            "saved_at": MONDAY - timedelta(days=i),
            "has_metadata": i < 6,
        }
        | {"feature_names": ["x"] * i}
        for i, path in enumerate(paths)
    ]
    folder = tmp_path / "catalog"
    folder.mkdir()
    write_rows(folder, "saved_models", entries, like=tiny_tables)
    (folder / "forest_trees.parquet").symlink_to(own_tables / "forest_trees.parquet")
    assert_matches_sql(
        serving.resolve_models(spark, str(folder)),
        BATCH_JOBS[serving.resolve_models],
        folder,
    )


def test_resolved_version_becomes_current_in_working_copy_only(
    spark, tiny_tables, tmp_path
):
    serving.resolve_models(spark, tiny_tables, str(tmp_path))
    copied = model_files.load_model(spark, str(tmp_path / "store/house/model_current"))
    original = ModelStore(spark, catalog_dir=tiny_tables).load(
        "house/models/version_10"
    )
    assert copied.feature_names == original.feature_names
    assert np.array_equal(copied.value, original.value) and np.array_equal(
        copied.left, original.left
    )
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["house"]


def test_best_model_is_promoted(spark, tables, tmp_path):
    candidates = collect_rows(serving.promote_best_model(spark, tables, str(tmp_path)))
    best_paths = [row["model_path"] for row in candidates if row["best"]]
    store = ModelStore(spark, str(tmp_path / "store"), tables)
    assert [store.release_name(store.resolve("district"))] == best_paths


def test_load_first_follows_fallback_order(spark, tiny_tables, fitted, tmp_path):
    store = ModelStore(spark, catalog_dir=tiny_tables)
    missing_path = str(tmp_path / "none")
    assert (
        store.load_first("district/model", explicit=fitted.folder).n_trees
        == SMALL_FOREST_SETTINGS.num_trees
    )
    assert (
        store.load_first("district/model", missing_path, fitted.folder).n_trees == 100
    )
    assert (
        store.load_first("trial/model_current", missing_path, fitted.folder).n_trees
        == SMALL_FOREST_SETTINGS.num_trees
    )
    with pytest.raises(ModelNotFound, match="none, trial/model_current"):
        store.load_first("trial/model_current", explicit=missing_path)


@pytest.mark.parametrize("damage", ["absent", "unreadable"])
def test_falls_back_to_local_copy_when_catalog_is_unavailable(
    spark, tiny_tables, tmp_path, damage
):
    local_dir = str(tmp_path / "local")
    tables_dir = tmp_path / "tables"
    ModelStore(spark, catalog_dir=tiny_tables).keep_local_copy(
        "district/model", local_dir
    )
    tables_dir.mkdir()
    for name in ("service_calls.parquet", "district_requests.parquet"):
        (tables_dir / name).symlink_to(f"{tiny_tables}/{name}")
    if damage == "unreadable":
        (tables_dir / "saved_models.parquet").write_text("deliberately not Parquet")
    for job in (serving.score_batch_calls, live_scoring.stream_score_districts):
        assert_matches_sql(
            job(spark, str(tables_dir), local_model_dir=local_dir),
            (BATCH_JOBS | STREAM_JOBS)[job],
            tiny_tables,
        )
        with pytest.raises(ModelNotFound, match=f"district/model, {tmp_path}/none"):
            job(spark, str(tables_dir), local_model_dir=str(tmp_path / "none"))


def test_invalid_value_fails_entire_batch_call_with_error_message(
    spark, own_tables, tiny_tables, tmp_path
):
    valid = dict.fromkeys(DISTRICT.features, " 2.5 ")
    batches = [
        [valid, valid | {"med_inc": "-1"}],
        [valid, valid | {"latitude": "3,5"}],
        [valid, None],
        [],
        None,
    ]
    calls = [
        {"call_id": i, "called_at": MONDAY, "channel": "batch", "inputs": batch}
        for i, batch in enumerate(batches)
    ]
    write_rows(own_tables, "service_calls", calls + calls, like=tiny_tables)
    responses_df = serving.score_batch_calls(spark, str(own_tables), str(tmp_path))
    assert_matches_sql(responses_df, BATCH_JOBS[serving.score_batch_calls], own_tables)
    assert {
        row["call_id"]: row["error"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "answers")))
    } == {
        0: None,
        1: "Input 1 has no number for latitude.",
        2: "Input 1 has no number for med_inc.",
    }


def test_backfill_is_idempotent(spark, tiny_tables, tmp_path):
    counts = [
        serving.rescore_prediction_log(spark, tiny_tables, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert (
        0 < counts[0] == counts[1] <= len(read_rows(tiny_tables, "house_predictions"))
    )


def test_model_save_is_atomic_when_any_step_fails(spark, fitted, tiny_tables, tmp_path):
    store = ModelStore(spark, catalog_dir=tiny_tables)
    store.copy_to(store.find("house/model"), str(tmp_path / "old"))
    old_tree_count = model_files.load_model(spark, str(tmp_path / "old")).n_trees
    tree_counts = []

    def inject_failure(operation, countdown):
        def wrapper(*args):
            if next(countdown) == 0:
                raise OSError("made up for the test")
            return operation(*args)

        return wrapper

    for n_steps in count():
        target, countdown = str(tmp_path / f"model-{n_steps}"), count(n_steps, -1)
        shutil.copytree(tmp_path / "old", target)
        with pytest.MonkeyPatch.context() as patch, suppress(OSError):
            for name in ("copy", "write_json", "replace", "rename", "make_folder"):
                patch.setattr(
                    Files, name, inject_failure(getattr(Files, name), countdown)
                )
            model_files.copy_model(spark, fitted.folder, target)
        tree_counts.append(model_files.load_model(spark, target).n_trees)
        if next(countdown) >= 0:
            break
    assert tree_counts == [old_tree_count] * 4 + [SMALL_FOREST_SETTINGS.num_trees] * 6
    assert (
        PipelineModel.load(target).stages[1].getNumTrees
        == SMALL_FOREST_SETTINGS.num_trees
        != old_tree_count
    )
