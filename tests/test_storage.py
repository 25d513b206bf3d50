"""Tests for balanced table reads and intermediate results on shared storage."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hearthcast import storage
from hearthcast.plans import live_monitoring
from hearthcast.sources import tables


def local_path(uri: str) -> Path:
    return Path(urlsplit(uri).path)


@pytest.fixture
def write_values(spark, tmp_path, setting, monkeypatch):
    """Return a function that writes about one input split per core, then ``duplicates`` identical rows per core."""
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "TINY_BYTES", 0)
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", 0)
    setting("spark.sql.files.openCostInBytes", 0)

    def write(duplicates: int) -> int:
        values = np.concatenate(
            [
                np.random.default_rng(1).random(cores * 50_000),
                np.zeros(cores * duplicates),
            ]
        )
        pq.write_table(
            pa.table({"value": values}),
            tmp_path / "values.parquet",
            row_group_size=5_000,
        )
        return len(values)

    return write


def test_balanced_scan_is_not_repartitioned(spark, tmp_path, write_values):
    write_values(duplicates=0)
    df = tables.read_balanced(spark, str(tmp_path), "values")
    assert "Repartition" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_scan_skewed_by_compressed_duplicates_is_rebalanced(
    spark, tmp_path, write_values
):
    n_rows = write_values(duplicates=100_000)
    partition_counts_df = (
        tables.read_balanced(spark, str(tmp_path), "values")
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == n_rows
    assert (
        max(counts)
        < tables.SKEW_FACTOR * n_rows / spark.sparkContext.defaultParallelism
    )


@pytest.fixture
def cluster_settings(spark, monkeypatch) -> dict[str, str]:
    """Patch the session to simulate a YARN cluster and return its mutable config."""
    settings: dict[str, str] = {}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    return settings


def test_shared_path_uses_configured_checkpoint_dir(spark, tmp_path, cluster_settings):
    cluster_settings["spark.checkpoint.dir"] = str(tmp_path)
    assert storage.new_shared_path(spark, "rows").startswith(f"{tmp_path}/hearthcast/")


def test_shared_path_requires_checkpoint_dir_on_cluster(spark, cluster_settings):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_shared_path(spark, "rows")


def test_temporary_folders_removes_only_folders_created_in_context(spark):
    persistent_df = storage.materialize(spark.range(3))
    with storage.temporary_folders(spark):
        temp_file = local_path(storage.materialize(persistent_df).inputFiles()[0])
        assert temp_file.exists()
    assert not temp_file.parent.exists()
    assert persistent_df.count() == 3


def test_stream_leaves_no_intermediate_tables(spark, tiny_tables, tmp_path):
    shared_dir = local_path(storage.new_shared_path(spark, "rows")).parent
    paths_before = set(shared_dir.glob("*"))
    assert live_monitoring.stream_error_alerts(
        spark, tiny_tables, str(tmp_path)
    ).count()
    assert set(shared_dir.glob("*")) == paths_before


def test_publish_json_is_atomic(spark, tmp_path):
    files = storage.Files(spark)
    path = tmp_path / "status.json"
    files.publish_json(str(path), 0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [files.publish_json(str(path), n) for n in range(30)]
        )
        observed = []
        while not future.done():
            observed.append(json.loads(path.read_text()))
    assert (
        observed == sorted(observed)
        and files.read_published(str(path)) == 29
        and [*tmp_path.iterdir()] == [path]
    )
