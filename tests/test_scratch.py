"""Tests that jobs clean up intermediate tables and models their results no longer depend on."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from hearthcast.models.fitting import ForestSettings
from hearthcast.plans.training import train_on_csv
from hearthcast.sources.model_files import load_model
from hearthcast.sources.tables import read_uploaded_lines
from hearthcast.storage import materialize, get_shared_root, stored_result


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the labels of shared directories created by the test that still exist."""
    root = Path(urlsplit(get_shared_root(spark)).path)
    paths_before = set(root.glob("hearthcast/*/*"))
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in set(root.glob("hearthcast/*/*")) - paths_before
    )


def test_training_leaves_only_the_saved_model(
    spark, tiny_tables, tmp_path, left_behind
):
    lines_df = read_uploaded_lines(spark, tiny_tables, "train")
    model_dir = str(tmp_path / "model")
    (report,) = train_on_csv(
        lines_df, model_dir, ForestSettings(num_trees=2, max_depth=2)
    ).collect()
    assert list(load_model(spark, model_dir).feature_names) == report["features"].split(
        ","
    )
    assert left_behind() == []


def test_failed_job_removes_intermediate_tables_and_keeps_input(spark, left_behind):
    @stored_result
    def materialize_then_fail(df):
        materialize(df.filter("id > 1"))
        raise ValueError("made up for the test")

    input_df = materialize(spark.range(5))
    with pytest.raises(ValueError, match="made up"):
        materialize_then_fail(input_df)
    assert left_behind() == ["rows"]
    assert input_df.count() == 5
