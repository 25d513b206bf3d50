"""Check that every deterministic batch job matches its reference SQL query."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthcast.plans import (
    dashboard,
    delivery,
    evaluation,
    explanations,
    requests,
    results,
    serving,
    uploads,
)
from tests.statements import BATCH_JOBS
from tests.support import assert_matches_sql


def by_name(job):
    return job.__name__


@pytest.mark.parametrize("job", BATCH_JOBS, ids=by_name)
def test_matches_sql_on_service_tables(spark, tables, job):
    assert_matches_sql(job(spark, tables), BATCH_JOBS[job], tables)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, tiny_tables):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(tiny_tables).glob("*.parquet"):
        is_catalog = path.stem in ("saved_models", "forest_trees")
        pq.write_table(
            pq.read_table(path) if is_catalog else pq.read_schema(path).empty_table(),
            folder / path.name,
        )
    return str(folder)


@pytest.mark.parametrize("job", BATCH_JOBS, ids=by_name)
def test_matches_sql_on_empty_tables(spark, empty_tables, job):
    assert_matches_sql(job(spark, empty_tables), BATCH_JOBS[job], empty_tables)


@pytest.mark.parametrize(
    "job",
    [
        uploads.csv_infer_schema,
        serving.score_form_calls,
        evaluation.evaluate_saved_models,
        explanations.partial_dependence,
        dashboard.dashboard_cards,
        results.daily_scorecard,
        requests.feature_drift,
        delivery.consumer_lag,
    ],
    ids=by_name,
)
def test_matches_sql_without_ansi_mode_broadcasts_or_aqe(
    spark, tiny_tables, job, setting, monkeypatch
):
    setting("spark.sql.ansi.enabled", False)
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr("hearthcast.operators.lookup.BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(job(spark, tiny_tables), BATCH_JOBS[job], tiny_tables)
