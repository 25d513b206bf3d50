"""Tests for scoring uploaded files, finding comparable listings and deploying a trained model."""

import json

import numpy as np
import pytest

from hearthcast.cli import main
from hearthcast.models.fitting import ForestSettings
from hearthcast.plans import deployment, live_scoring_sql, pricing, pricing_sql
from hearthcast.plans.shared_sql import HOUSE_REQUESTS
from hearthcast.profiles import HOUSE
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    read_rows,
    collect_rows,
    read_usable_rows,
    write_csv_lines,
)


def test_scored_files_include_status_and_price(spark, own_tables, tmp_path):
    header = ",".join(f" {name.upper()}" for name in reversed(HOUSE.features))
    house = "5,1,1.25,1990,2,3,1800"
    files = {
        ("a", 1): ["", header, house, house.replace("5", "x", 1), '1,"2'],
        ("a", 2): ["lot_size,other", "1,2"],
        ("legacy", 3): [f"{house},"],
    }
    write_csv_lines(own_tables, files)
    assert (
        main(
            [
                "price-files",
                "--source",
                f"{own_tables}/csv_lines.parquet",
                "--tables",
                str(own_tables),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(
        pricing.score_uploaded_files(spark, str(own_tables), str(tmp_path)),
        pricing_sql.PRICED_LINES,
        own_tables,
    )
    lines = "".join(
        part.read_text()
        for part in sorted(tmp_path.glob("files/folder=a/file_id=1/part-*"))
    ).splitlines()
    assert (
        lines[0] == f"{header},status,price_usd"
        and float(lines[1].removeprefix(f"{house},priced,")) > 0
    )
    assert lines[2].endswith(",bad_input,") and lines[3:] == ['1,"2",wrong_cell_count,']
    report = {
        row.file_id: row
        for row in spark.read.parquet(str(tmp_path / "report")).collect()
    }
    assert [report[n].n_priced for n in (1, 2, 3)] == [1, 0, 1] and len(
        report[2].lacks["house/model"]
    ) == 6


def test_comparable_houses_approximate_exact_nearest_neighbors(spark, tables):
    listings = np.unique(
        [
            [row[name] for name in (*HOUSE.features, HOUSE.key, HOUSE.label)]
            for row in read_usable_rows(tables, HOUSE)
        ],
        axis=0,
    )
    features, matches_by_request = listings[:, :7], {}
    for row in collect_rows(
        pricing.comparable_houses(spark, tables).orderBy("match_rank")
    ):
        matches_by_request.setdefault(row["message_id"], []).append(row)
    requests = run_duckdb_query(tables, f"FROM {HOUSE_REQUESTS}")
    assert set(matches_by_request) == {row["message_id"] for row in requests}
    for request in requests:
        distances = np.linalg.norm(
            (features - [request[name] for name in HOUSE.wire_fields])
            / features.std(axis=0),
            axis=1,
        )
        matches = matches_by_request[request["message_id"]]
        assert [row["match_rank"] for row in matches] == [1, 2, 3, 4, 5]
        assert matches[-1]["distance"] <= 1.1 * np.sort(distances)[4] * (1 + 1e-9)
        assert np.isclose(
            distances[listings[:, 7] == matches[0]["house_id"]], matches[0]["distance"]
        ).any()


def test_launched_service_uses_newly_trained_model(spark, tables):
    results = collect_rows(
        deployment.train_then_launch(
            spark, tables, settings=ForestSettings(num_trees=20, max_depth=8)
        )
    )
    baseline = {
        row["message_id"]: row["prediction"]
        for row in run_duckdb_query(tables, live_scoring_sql.SCORED_HOUSE_REQUESTS)
    }
    model_paths = [
        row["model_path"]
        for row in read_rows(tables, "saved_models")
        if row["model_path"].startswith("house/models/")
    ]
    assert len(results) == len(read_rows(tables, "house_requests"))
    assert {row["version"] for row in results} == {
        1 + max(int(path.rpartition("_")[2]) for path in model_paths)
    }
    actual = {
        row["message_id"]: row["prediction"] for row in results if row["answered"]
    }
    assert (
        set(actual) == set(baseline)
        and np.mean([abs(actual[key] / baseline[key] - 1) for key in baseline]) < 0.1
    )


def test_cli_train_launch_and_dashboard_with_consumer_group(
    spark, tiny_tables, tmp_path, caplog
):
    store_args = ["--root", str(tmp_path / "models")]
    topic_args = [
        "--input",
        f"{tiny_tables}/house_requests.parquet",
        "--output",
        str(tmp_path / "replies"),
        "--progress",
        str(tmp_path / "scorer"),
    ]
    assert (
        main(
            [
                "train",
                "--csv",
                f"{tiny_tables}/csv_lines.parquet",
                "--folder",
                "train",
                "--trees",
                "2",
                *store_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "launch",
                *store_args,
                *topic_args,
                "--kind",
                "district",
                "--store",
                "house",
            ]
        )
        == 1
        and "Square_Footage" in caplog.text
    )
    assert main(["launch", *store_args, *topic_args]) == 0
    group_args = [
        "--group",
        "newcomer",
        "--commits",
        f"{tiny_tables}/consumer_commits.parquet",
        "--start",
        "earliest",
    ]
    assert (
        main(
            [
                "dashboard",
                "--input",
                str(tmp_path / "replies"),
                "--progress",
                str(tmp_path / "board"),
                *group_args,
            ]
        )
        == 0
    )
    assert json.loads((tmp_path / "board/stats.json").read_text())["total"] == len(
        run_duckdb_query(tiny_tables, f"FROM {HOUSE_REQUESTS}")
    )
