"""Tests for training jobs: reported row counts and accuracy on held-out data."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from hearthcast.models.fitting import ForestSettings
from hearthcast.models.training import train_on_table
from hearthcast.operators.columns import Untrainable
from hearthcast.operators.splits import assign_split
from hearthcast.plans import training
from hearthcast.plans.shared_sql import CSV_LINES, DAY, LABELLED_REQUESTS, parse_decimal
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.model_files import load_model
from hearthcast.sources.tables import read_uploaded_lines
from tests.support import (
    run_duckdb_query,
    r_squared,
    collect_rows,
    read_usable_rows,
    write_csv_lines,
)

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=5, max_depth=4)


def test_trains_and_saves_house_model_from_csv(spark, tables, tmp_path):
    (report,) = collect_rows(training.train_house_model(spark, tables, str(tmp_path)))
    (expected,) = run_duckdb_query(
        tables,
        f"""{CSV_LINES}
        SELECT count(*) AS n_rows,
               count(*) FILTER (len(cells) = 8 AND list_count(list_transform(cells, lambda c: {parse_decimal("c")})) = 8)
                   AS n_usable
        FROM lines WHERE folder = 'train' AND NOT is_header""",
    )
    assert (report["n_rows"], report["n_usable"]) == (
        expected["n_rows"],
        expected["n_usable"],
    )
    assert report["n_train"] + report["n_test"] == expected["n_usable"]
    assert report["n_test"] == expected["n_usable"] // 5
    assert (
        report["label_source"] == "House_Price"
        and report["r2"] >= 0.8
        and report["mae"] < report["rmse"]
    )
    saved_model = load_model(spark, str(tmp_path / "model"))
    assert (",".join(saved_model.feature_names), saved_model.n_trees) == (
        report["features"],
        100,
    )


def test_excludes_incomplete_and_malformed_lines(spark, tmp_path):
    valid_lines = [f"{n},note,{2 * n},{n % 3}" for n in range(20)]
    invalid_lines = ["", "1,x,n/a,2", ",x,3,2", "1,x,3", "1,x,3,2,5"]
    write_csv_lines(
        tmp_path,
        {
            ("train", 2): ["other,names,go,unused", *valid_lines],
            ("train", 1): ["2 a,b,price,c.d", *invalid_lines],
        },
    )
    (report,) = collect_rows(
        training.train_on_csv(
            read_uploaded_lines(spark, str(tmp_path)),
            str(tmp_path / "model"),
            SMALL_FOREST_SETTINGS,
        )
    )
    assert [*report.values()][:6] == ["price", "f_2_a,c_d", 24, 20, 16, 4]


@pytest.mark.parametrize("n_lines", [1, 9])
def test_trains_on_small_datasets(spark, tmp_path, n_lines):
    write_csv_lines(
        tmp_path,
        {("train", 1): ["size,price", *(f"{n},{2 * n}" for n in range(n_lines))]},
    )
    (report,) = collect_rows(
        training.train_on_csv(
            read_uploaded_lines(spark, str(tmp_path)),
            str(tmp_path / "model"),
            SMALL_FOREST_SETTINGS,
        )
    )
    assert report["n_usable"] == n_lines and report["n_test"] == n_lines // 5


def test_handles_special_characters_in_names_and_isolates_storage_failures(
    spark, tmp_path, caplog
):
    lines = ["a`b,input_1,price", *(f"{n},{n % 3},{2 * n}" for n in range(12))]
    write_csv_lines(tmp_path, {("é" * 200, 1): lines, ("blocked", 2): lines})
    (tmp_path / "out/models").mkdir(parents=True)
    (tmp_path / "out/models/folder=blocked").write_text("a file in the model's place")
    outcomes = collect_rows(
        training.train_every_folder(
            spark, str(tmp_path), str(tmp_path / "out")
        ).orderBy("folder")
    )
    assert [row["status"] for row in outcomes] == [
        "failed",
        "trained",
    ] and "other than a model" in caplog.text
    assert (
        "other than a model"
        in json.loads((tmp_path / "out/models.failures.json").read_text())["blocked"]
    )
    (model_dir,) = (tmp_path / "out/models").glob("folder=%*")
    assert load_model(spark, str(model_dir)).feature_names == ("a`b", "input_1")


def test_rejects_column_name_collisions_before_writing_output(spark, tmp_path):
    write_csv_lines(tmp_path, {("train", 1): ["a.b,a-b,price", "1,2,3"]})
    with pytest.raises(Untrainable, match="name_clash"):
        training.train_house_model(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_each_folder_produces_model_or_failure_reason(spark, tmp_path):
    rng = random.Random(7)
    valid_lines = [f"{x},{rng.random()},{3 * x},yes" for x in range(200)]
    folders = {
        "../good": ["size,features,price,sold", *valid_lines, "1,,2,no", "short"],
        "name_clash": ["a,A,price", "1,2,3"],
        "label_not_numeric": ["a,price", "1,2", "1,two"],
        "no_features": ["a,price", "x,2"],
        "too_few_rows": ["a,price", *["1,2"] * 9],
    }
    files = {
        (folder, file_id): lines
        for file_id, (folder, lines) in enumerate(folders.items())
    }
    write_csv_lines(tmp_path, files | {("blank", 9): [" "]})
    outcomes = {
        row["folder"]: row
        for row in collect_rows(
            training.train_every_folder(spark, str(tmp_path), str(tmp_path))
        )
    }

    trained = outcomes.pop("../good")
    assert (trained["status"], trained["n_features"], trained["n_usable"]) == (
        "trained",
        2,
        200,
    )
    assert trained["r2"] > 0.8
    (model_dir,) = (tmp_path / "models").iterdir()
    assert load_model(spark, str(model_dir)).feature_names == ("size", "features")
    assert outcomes.pop("blank")["status"] == "label_not_numeric"
    assert [[*row.values()] for row in outcomes.values()] == [
        [name, name, None, None, None] for name in outcomes
    ]
    assert len(outcomes) == 4


def test_trains_on_arbitrary_typed_table(spark, tmp_path):
    rows = [
        (n, n % 17, "text", float(n % 17) * 3 if n else math.nan) for n in range(300)
    ]
    df = spark.createDataFrame(
        rows, "`row id` long, `2.x` int, note string, value double"
    )
    roles, run = train_on_table(
        df, str(tmp_path / "model"), key="row id", settings=SMALL_FOREST_SETTINGS
    )
    assert (roles.label, roles.features, run.n_usable, len(run.preview)) == (
        "value",
        ["f_2_x"],
        299,
        10,
    )
    assert run.r2 > 0.95
    preview_features = np.array([[row.price / 3] for row in run.preview])
    assert [row.prediction for row in run.preview] == run.model.forest.predict(
        preview_features
    ).tolist()


def test_excludes_test_split_from_training(spark, tmp_path):
    test_df = (
        spark.range(50)
        .filter(assign_split(["id"]) == "test")
        .selectExpr("id", "id AS size", "id AS price")
    )
    with pytest.raises(Untrainable, match="training side"):
        train_on_table(
            test_df, str(tmp_path / "model"), key="id", settings=SMALL_FOREST_SETTINGS
        )


def test_district_model_generalizes_to_test_split(spark, tables):
    scored = collect_rows(training.train_district_model(spark, tables))
    assert {row["district_id"]: row["target"] for row in scored} == {
        row["district_id"]: row["target"] for row in read_usable_rows(tables, DISTRICT)
    }
    test_pairs = [
        (row["target"], row["prediction"]) for row in scored if row["subset"] == "test"
    ]
    train_labels = [row["target"] for row in scored if row["subset"] == "train"]
    assert 0.15 < len(test_pairs) / len(scored) < 0.25 and r_squared(test_pairs) >= 0.6
    assert all(
        min(train_labels) <= row["prediction"] <= max(train_labels) for row in scored
    )


def test_new_model_version_predictions_match_after_reload(spark, tables, tmp_path):
    scored = collect_rows(training.save_model_version(spark, tables, str(tmp_path)))
    assert len(scored) == len(read_usable_rows(tables, HOUSE))
    assert all(row["prediction"] == row["reloaded_prediction"] for row in scored)
    assert r_squared((row["house_price"], row["prediction"]) for row in scored) >= 0.8
    assert {row["version"] for row in scored} == {12}
    assert [path.name for path in (tmp_path / "store/house/models").iterdir()] == [
        "version_12"
    ]


def test_cross_validation_predicts_every_row_out_of_fold(spark, tables):
    scored = collect_rows(training.cross_validate_forest(spark, tables))
    assert sorted(row["district_id"] for row in scored) == sorted(
        row["district_id"] for row in read_usable_rows(tables, DISTRICT)
    )
    fold_sizes = Counter(row["fold"] for row in scored)
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5] and all(
        0.15 < size / len(scored) < 0.25 for size in fold_sizes.values()
    )
    # The upper bound detects leakage: a forest of this depth scores much higher on its training rows.
    assert (
        0.65 <= r_squared((row["target"], row["prediction"]) for row in scored) < 0.88
    )


def test_tuning_saves_model_with_lowest_rmse(spark, tables, tmp_path):
    trials = collect_rows(training.tune_forest(spark, tables, str(tmp_path)))
    (best,) = [row for row in trials if row["best"]]
    assert {(row["num_trees"], row["max_depth"]) for row in trials} == {
        (20, 5),
        (20, 10),
        (100, 5),
        (100, 10),
    }
    assert {(row["n_usable"], row["n_test"]) for row in trials} == {
        (len(read_usable_rows(tables, HOUSE)), best["n_test"])
    }
    assert best["rmse"] == min(row["rmse"] for row in trials) and best["r2"] >= 0.8
    assert all(row["r2"] >= 0.75 for row in trials)
    assert load_model(spark, str(tmp_path / "model")).n_trees == best["num_trees"]
    assert (
        json.loads((tmp_path / "model/_tuning.json").read_text())["max_depth"]
        == best["max_depth"]
    )


def test_retraining_with_recent_labels_outperforms_served_model(
    spark, tables, tmp_path
):
    scored = collect_rows(
        training.retrain_with_recent_labels(spark, tables, str(tmp_path))
    )
    last_day_rows = run_duckdb_query(
        tables,
        f"SELECT message_id FROM {LABELLED_REQUESTS} QUALIFY {DAY} = max({DAY}) OVER ()",
    )
    assert sorted(row["message_id"] for row in scored) == sorted(
        row["message_id"] for row in last_day_rows
    )
    old_r2, new_r2 = (
        r_squared((row["actual_price"], row[name]) for row in scored)
        for name in ("old_prediction", "new_prediction")
    )
    assert new_r2 > old_r2
    assert (tmp_path / "store/district/models/version_4/metadata").is_dir()


def test_append_new_rows_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 1.0), (None, 1.0), (None, 2.0)], "key long, value double"
    )
    counts = [
        training.append_new_rows(batch_df, str(tmp_path / "table")).count()
        for batch_df in (df.limit(2), df, df)
    ]
    assert counts == [2, 3, 3]
