"""Tests for multi-partition Parquet topics: creation, appends, and independent offsets for responses."""

from collections import defaultdict

import pytest

from hearthcast.plans import live_scoring_sql
from hearthcast.plans.topic_operations import serve_partitioned_topics
from hearthcast.sources import topics
from hearthcast.sources.topics import FolderTopic, open_table_topic
from hearthcast.streaming.monitors import PriceSummary
from tests.support import (
    add_messages,
    assert_same_rows,
    message,
    run_duckdb_query,
    read_rows,
    collect_rows,
)


def make_numbered_messages(spark, count):
    return spark.range(count, numPartitions=2).selectExpr(
        "id", "id AS source_id", "string(id) AS payload"
    )


def offsets_by_partition(positions):
    offsets = defaultdict(list)
    for partition, offset in positions:
        offsets[partition].append(offset)
    return dict(offsets)


def test_append_partitions_round_robin_without_reading_existing_messages(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    assert (
        not topic.exists()
        and topic.create(4)
        and topic.end_offsets() == dict.fromkeys(range(4), 0)
    )
    topic.append(make_numbered_messages(spark, 6), sequence="id")
    assert not topic.create(2)

    # Temporarily corrupt the existing files to verify that the next appends do not read them.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    reopened_topic = FolderTopic(spark, str(tmp_path))
    reopened_topic.append(make_numbered_messages(spark, 0), sequence="id")
    reopened_topic.append(make_numbered_messages(spark, 5))
    assert sorted(
        row.source_id for row in reopened_topic.read_traced(own_only=True).collect()
    ) == list(range(5))
    for path, content in original_contents.items():
        path.write_bytes(content)

    stored_df = (
        topic.read_traced()
        .orderBy("sequence_no")
        .select("sequence_no", "topic_partition", "topic_offset")
    )
    assert stored_df.collect() == [(n, n % 4, n // 4) for n in range(11)]
    assert topic.end_offsets() == {0: 3, 1: 3, 2: 3, 3: 2}


def test_conflicting_append_fails_and_removes_staged_files(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    concurrent_writer = FolderTopic(spark, str(tmp_path))
    stale_ledger = topic._ledger()
    concurrent_writer.append(make_numbered_messages(spark, 3), sequence="id")
    monkeypatch.setattr(topic, "_ledger", lambda: stale_ledger)
    with pytest.raises(FileExistsError):
        topic.append(make_numbered_messages(spark, 7), sequence="id")
    assert concurrent_writer.count() == 3 and not list(tmp_path.rglob("_staged*"))


def test_messages_are_traced_through_both_topics_after_replay(spark, tables, tmp_path):
    serve_partitioned_topics(spark, tables, str(tmp_path))
    # Delete the last commit file to make Spark replay a micro-batch that is already in the topic.
    commit_path = max((tmp_path / "scorer/checkpoint/commits").glob("[0-9]"))
    commit_path.unlink()
    commit_path.with_name(f".{commit_path.name}.crc").unlink(missing_ok=True)
    traced_df = serve_partitioned_topics(spark, tables, str(tmp_path))
    rows = collect_rows(traced_df.orderBy("id"))

    source_rows = sorted(
        read_rows(tables, "house_requests"),
        key=lambda row: (row["record_ts"], row["message_id"]),
    )
    assert [(row["id"], row["message_id"]) for row in rows] == [
        (n, row["message_id"]) for n, row in enumerate(source_rows)
    ]
    expected_predictions = run_duckdb_query(
        tables,
        f"SELECT message_id, prediction FROM ({live_scoring_sql.SCORED_HOUSE_REQUESTS})",
    )
    assert_same_rows(
        traced_df.filter("answer_offset IS NOT NULL").select(
            "message_id", "prediction"
        ),
        expected_predictions,
    )
    request_positions = [
        (row["request_partition"], row["request_offset"]) for row in rows
    ]
    response_positions = sorted(
        (row["answer_partition"], row["answer_offset"])
        for row in rows
        if row["prediction"] is not None
    )
    for positions in (request_positions, response_positions):
        assert offsets_by_partition(positions) == {
            p: list(range(len(positions[p::3]))) for p in range(3)
        }
    requests, predictions = (
        FolderTopic(spark, str(tmp_path / name)) for name in ("requests", "predictions")
    )
    assert [
        row.payload for row in requests.read_traced().orderBy("sequence_no").collect()
    ] == [row["payload"] for row in source_rows]
    assert (requests.n_loads(), predictions.n_loads()) == (
        2,
        2,
    ) and commit_path.exists()
    assert predictions.read_rejects().filter(
        "reject_reason IS NOT NULL"
    ).count() == len(source_rows) - len(expected_predictions)


def test_empty_table_produces_two_empty_topics(spark, own_tables, tmp_path):
    add_messages(own_tables, "house_requests", [])
    assert serve_partitioned_topics(
        spark, str(own_tables), str(tmp_path), partitions=2
    ).isEmpty()
    assert FolderTopic(spark, str(tmp_path / "predictions")).end_offsets() == {
        0: 0,
        1: 0,
    }


def test_file_source_fallback_for_hadoop_only_storage_persists_across_restarts(
    spark, tmp_path, monkeypatch
):
    summary = PriceSummary(spark, str(tmp_path / "out"))

    def append_and_get_total(*messages):
        add_messages(tmp_path, "topic", messages)
        summary.run(open_table_topic(spark, str(tmp_path), "topic"))
        return summary.stats().first().total

    with monkeypatch.context() as patch:
        patch.setattr(topics, "can_open", lambda uri: False)
        assert append_and_get_total(message(1, "{}"), message(2, "{}")) == 2
    assert append_and_get_total(message(3, "{}")) == 3


def test_rejects_checkpoint_from_another_topic(spark, tmp_path):
    add_messages(tmp_path, "topic", [message(1, "{}")])
    (tmp_path / "checkpoint/offsets").mkdir(parents=True)
    (tmp_path / "checkpoint/offsets/0").write_text(
        'v1\n{}\n{"topic": "file:/elsewhere"}'
    )
    with pytest.raises(ValueError, match="does not read"):
        open_table_topic(spark, str(tmp_path), "topic").stream(
            progress_dir=str(tmp_path)
        )
