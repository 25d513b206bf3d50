"""End-to-end CLI tests, from CSV files on disk to a published error report."""

import json

from hearthcast.cli import jobs, main
from hearthcast.profiles import DISTRICT, HOUSE
from hearthcast.sources.model_store import ModelStore
from tests.support import collect_rows, read_usable_rows


def test_stage_train_score_publish_serve_and_monitor(spark, tiny_tables, tmp_path):
    rows = read_usable_rows(tiny_tables, DISTRICT)
    lines = [
        ",".join(repr(row[name]) for name in (*DISTRICT.features, "target"))
        for row in rows
    ]
    (tmp_path / "census").mkdir()
    (tmp_path / "census/all.csv").write_text(
        "\n".join([",".join([*DISTRICT.wire_fields, "target"]), *lines])
    )

    for command in (
        "stage --source {0}/census --target {0}/staged",
        "train --csv {0}/staged --folder census --model {0}/store/district/model --trees 5 --depth 4",
        "score --csv {0}/census --model {0}/nowhere {0}/store/district/model --output {0}/scored",
        "publish --source {0}/staged --topic {0}/requests --limit 30",
        "serve --model {0}/store/district/model --inputs district --labelled --console"
        " --input {0}/requests --output {0}/results --progress {0}/scorer",
        "monitor --input {0}/results --progress {0}/monitor",
        "launch --root {0}/store --store district --input {0}/requests --output {0}/prices --progress {0}/service",
        "dashboard --input {0}/prices --progress {0}/dashboard --start earliest",
    ):
        assert main(command.format(tmp_path).split()) == 0, command

    scored = collect_rows(spark.read.parquet(str(tmp_path / "scored")))
    series = json.loads((tmp_path / "monitor/errors.json").read_text())["series"]
    assert len(scored) == len(rows)
    assert [point["predicted_k"] for point in series] == [
        row["prediction"] * 100 for row in scored[:30]
    ]
    assert json.loads((tmp_path / "dashboard/stats.json").read_text())["total"] == 30


def test_score_csv_skips_unparseable_values_and_rejects_staged_files(
    spark, tiny_tables, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "store"), tiny_tables)
    store.make_current(store.find("house/model"))
    (tmp_path / "houses").mkdir()
    lines = [
        ",".join(HOUSE.wire_fields),
        "1800,3,2,1990,1.25,1,5",
        "large,3,2,1990,1.25,1,5",
    ]
    (tmp_path / "houses/all.csv").write_text("\n".join(lines))

    def run_cli(command):
        return main(command.format(tmp_path).split())

    assert (
        run_cli(
            "score --csv {0}/houses --model {0}/store/house/model_current --output {0}/scored"
        )
        == 0
    )
    scored = collect_rows(spark.read.parquet(str(tmp_path / "scored")))
    assert {row["f_4012"]: row["prediction"] is None for row in scored} == {
        "1800": False,
        "large": True,
    }
    assert run_cli("stage --source {0}/houses --target {0}/staged") == 0
    assert (
        run_cli(
            "score --csv {0}/staged --model {0}/store/house/model_current --output {0}/again"
        )
        == 1
    )


def test_failed_command_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            [
                "train",
                "--csv",
                str(tmp_path / "missing.csv"),
                "--model",
                str(tmp_path / "model"),
            ]
        )
        == 1
    )


def test_jobs_can_be_listed_and_run_by_name(spark, tiny_tables, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    assert (
        main(
            [
                "run",
                "recent_price_stats",
                "--tables",
                tiny_tables,
                "--save",
                str(tmp_path / "stats"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "stats")).count() == 1
