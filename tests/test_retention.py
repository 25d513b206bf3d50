"""Tests that topic retention preserves offsets, recovers from interruptions and reports data loss to consumers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthcast.plans.topic_operations import stream_through_retention
from hearthcast.sources import topics
from hearthcast.sources.retention import RetainedTopic
from hearthcast.sources.topics import open_table_topic
from hearthcast.storage import Files
from hearthcast.streaming.launches import Launches
from tests.support import TOPIC_SCHEMA, add_messages, message, collect_rows

SECONDS_PER_DAY = 86_400


def test_expiry_recovers_from_interruption_and_preserves_offsets(
    spark, tmp_path, monkeypatch, caplog
):
    fully_expired = [message(offset, "old", 0) for offset in (50, 51)]
    partly_expired = [
        message(n, "x", ts, partition=1)
        for n, ts in enumerate(
            [0, SECONDS_PER_DAY - 0.001, SECONDS_PER_DAY, 0, 2 * SECONDS_PER_DAY]
        )
    ]
    add_messages(tmp_path, "topic", [*fully_expired, *partly_expired])
    positions_df = spark.createDataFrame(
        [(1, 1)], "topic_partition long, next_offset long"
    )

    def open_retained_topic():
        return RetainedTopic(
            spark,
            str(tmp_path / "copy"),
            open_table_topic(spark, str(tmp_path), "topic"),
        )

    def interrupt(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Files, "publish_json", interrupt)
        open_retained_topic().expire(positions_df)
    assert sorted(open_retained_topic().expire(positions_df).collect()) == [
        (0, 52, 2, 0, None),
        (1, 2, 2, 3, 1),
    ]
    assert open_retained_topic().expire(positions_df).collect() == [(1, 2, 0, 3, 0)]

    topic = open_retained_topic()
    topic.append(spark.sql("SELECT 'new' AS payload, 0L AS n"), sequence="n")
    unread = (
        topic.read_from(positions_df)
        .select("topic_partition", "topic_offset")
        .collect()
    )
    assert (
        sorted(unread) == [(0, 52), (1, 2), (1, 3), (1, 4)]
        and "1 offsets in 1 partitions" in caplog.text
    )


def read_ids_on_disk(folder):
    """Return the sorted message IDs from all Parquet files under ``folder``, including hidden files."""
    return sorted(
        msg_id
        for path in folder.rglob("*.parquet")
        for msg_id in pq.read_table(path)["message_id"].to_pylist()
    )


def test_expiry_deletes_current_run_files_and_rewrites_only_boundary_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "FILE_MESSAGES", 10)

    def append_messages(topic, offsets):
        rows = [message(n, "x", 3600 * n) for n in offsets]
        topic.add_unchanged(
            spark.createDataFrame(pa.Table.from_pylist(rows, TOPIC_SCHEMA))
        )

    append_messages(RetainedTopic(spark, str(tmp_path)), range(5))
    topic = RetainedTopic(spark, str(tmp_path))
    append_messages(topic, range(5, 10))
    append_messages(topic, range(10, 60))
    contents_before = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert topic.expire().collect() == [(0, 35, 35, 25, None)]

    assert sorted(row.topic_offset for row in topic.read().collect()) == list(
        range(35, 60)
    )
    assert read_ids_on_disk(tmp_path) == [*range(5), *range(35, 60)]
    assert (
        sum(
            path.read_bytes() != contents_before[path]
            for path in tmp_path.rglob("*.parquet")
        )
        == 1
    )
    assert {row.file.split("/")[0] for row in topic.expired_files().collect()} == {
        "load-0000000001"
    }
    with pytest.raises(ValueError, match="already given out"):
        append_messages(topic, [59])


def test_scorer_survives_two_expiries_and_reports_lost_offsets(
    spark, tiny_tables, tmp_path
):
    results = collect_rows(stream_through_retention(spark, tiny_tables, str(tmp_path)))
    status = Launches(spark, str(tmp_path / "scorer")).status()
    assert (status.launch, status.state) == (1, "clean")
    assert (
        sum(status.lost_offsets.values())
        == sum(row["status"] == "lost" for row in results)
        > 0
    )
    assert read_ids_on_disk(tmp_path / "requests") == sorted(
        row["message_id"] for row in results if row["stored"]
    )
