"""Tests that the offset source delivers each message exactly once, in bounded batches, for any file layout."""

import json
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthcast.sources import offset_source
from hearthcast.sources.offset_source import (
    LEDGER_FILE,
    RETENTION_FILE,
    TopicSource,
    can_open,
)
from tests.support import TOPIC_SCHEMA, message


def write(path, messages, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(messages, TOPIC_SCHEMA), path, **options)


class Consumer:
    """Drives the stream reader as Spark does, round-tripping offsets through JSON."""

    def __init__(self, folder, **settings):
        defaults = {
            "measured": [0, ""],
            "extents": {},
            "max_messages": None,
            "follow": True,
            "hold": "",
            "cores": 4,
        }
        self.settings = defaults | {"topic": f"file:{folder}"} | settings
        self.position = None
        self.restart()
        self.position = self.reader.initialOffset()

    def restart(self):
        self.reader = TopicSource({"settings": json.dumps(self.settings)}).streamReader(
            None
        )
        if self.position:
            self.reader.partitions(self.start, self.position)

    def plan(self):
        self.start, self.position = self.position, json.loads(
            json.dumps(self.reader.latestOffset())
        )
        return self.reader.partitions(self.start, self.position)

    def read(self, tasks):
        return [
            row
            for task in tasks
            for batch in self.reader.read(task)
            for row in batch.to_pylist()
        ]

    def offsets(self):
        return sorted(row["topic_offset"] for row in self.read(self.plan()))


@pytest.mark.parametrize("seed", range(20))
def test_batches_are_bounded_ordered_and_replayable(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(offset_source, "MIN_TASK_MESSAGES", 5)
    rng = random.Random(seed)
    stride = 1 + seed % 2 * 10**6
    start_offsets = {0: 3 * 10**9, 1: -5, 7: 100}
    sent = [
        message(
            start_offset + n * stride,
            rng.choice(["x", None]),
            n,
            rng.choice([1, None]),
            partition,
        )
        for partition, start_offset in start_offsets.items()
        for n in range(rng.randrange(1, 90))
    ]
    rng.shuffle(sent)
    for part in range(3):
        write(
            tmp_path / f"{part}.parquet",
            sent[part::3],
            row_group_size=16,
            write_statistics=seed % 3 > 0,
        )
    consumer, received, last_offsets = Consumer(tmp_path, max_messages=30), [], {}
    while batch := consumer.read(consumer.plan()):
        assert len(batch) <= 30 + 2 * len(start_offsets)
        assert all(
            row["topic_offset"] > last_offsets.get(row["topic_partition"], -9)
            for row in batch
        )
        batch.sort(key=lambda row: row["message_id"])
        last_offsets |= {row["topic_partition"]: row["topic_offset"] for row in batch}
        received += batch
        if rng.random() < 0.5:
            consumer.restart()
        if rng.random() < 0.5:
            replayed = consumer.read(
                consumer.reader.partitions(consumer.start, consumer.position)
            )
            assert sorted(replayed, key=lambda row: row["message_id"]) == batch
    assert sorted(received, key=lambda row: row["message_id"]) == sorted(
        sent, key=lambda row: row["message_id"]
    )


def test_single_row_group_is_split_across_cores(tmp_path):
    write(tmp_path / "one.parquet", [message(n, "x") for n in range(40_000)])
    consumer = Consumer(tmp_path / "one.parquet")
    assert Counter(len(consumer.read([task])) for task in consumer.plan()) == {
        10_000: 4
    }


def test_position_size_stays_constant_and_late_offsets_are_delivered(tmp_path):
    consumer = Consumer(tmp_path)
    position_sizes = set()
    for n in range(100, 160):
        write(tmp_path / f"{n}.parquet", [message(2 * n, "x")])
        assert consumer.offsets() == [2 * n]
        position_sizes.add(len(json.dumps(consumer.position)))
    write(tmp_path / "late.parquet", [message(201, "x"), message(999, "x")])
    consumer.restart()
    assert (
        len(position_sizes) == 1
        and consumer.offsets() == [201, 999]
        and consumer.offsets() == []
    )


def test_hold_file_pauses_consumption(tmp_path):
    write(tmp_path / "topic/a.parquet", [message(n, "x") for n in range(4)])
    consumer = Consumer(
        tmp_path / "topic", max_messages=2, hold=f"file:{tmp_path}/hold"
    )
    assert consumer.offsets() == [0, 1]
    (tmp_path / "hold").touch()
    assert consumer.offsets() == [] and consumer.start == consumer.position
    (tmp_path / "hold").unlink()
    assert consumer.offsets() == [2, 3]


def test_reader_ignores_new_files_when_follow_is_disabled(tmp_path):
    write(tmp_path / "a.parquet", [message(0, "x"), message(1, "x")])
    consumer = Consumer(tmp_path, max_messages=1, follow=False)
    assert consumer.offsets() == [0]
    write(tmp_path / "b.parquet", [message(2, "x")])
    assert [consumer.offsets(), consumer.offsets()] == [[1], []]


def test_file_deleted_after_planning_raises_unless_expired(tmp_path):
    load_dir = tmp_path / "load-0000000001"
    for name, offsets in (("a", range(10)), ("b", range(10, 40))):
        write(
            load_dir / f"messages/part=0/{name}.parquet",
            [message(n, "x") for n in offsets],
            row_group_size=4,
        )
    (load_dir / LEDGER_FILE).write_text(json.dumps({"extents": {0: [0, 40, 40]}}))
    consumer = Consumer(tmp_path, max_messages=20)
    tasks = consumer.plan()
    (load_dir / "messages/part=0/a.parquet").unlink()
    with pytest.raises(FileNotFoundError):
        consumer.read(tasks)

    (tmp_path / RETENTION_FILE).write_text('{"0": 13}')
    write(
        load_dir / "messages/part=0/b.parquet",
        [message(n, "x") for n in range(13, 40)],
        row_group_size=4,
    )
    assert sorted(row["topic_offset"] for row in consumer.read(tasks)) == list(
        range(13, 20)
    )
    (tmp_path / RETENTION_FILE).write_text('{"0": 35}')
    assert consumer.offsets() == list(range(35, 40)) and consumer.position["lost"] == {
        "0": 15
    }


def test_can_open_rejects_missing_paths_and_unsupported_filesystems(tmp_path):
    assert (
        can_open(f"file:{tmp_path}")
        and not can_open(f"file:{tmp_path}/none")
        and not can_open("madeup://host/path")
    )


def test_large_row_group_is_read_with_bounded_memory(tmp_path):
    n_messages = 900_000
    offsets = np.arange(n_messages)
    table = pa.table(
        {
            "message_id": offsets,
            "topic_partition": offsets % 3,
            "topic_offset": offsets // 3,
        }
    )
    pq.write_table(table, tmp_path / "large.parquet", row_group_size=n_messages)
    consumer = Consumer(tmp_path, cores=2)
    tasks = consumer.plan()
    delivery_counts = np.zeros(n_messages, np.int8)
    tracemalloc.start()
    try:
        for task in tasks:
            for batch in consumer.reader.read(task):
                delivery_counts[batch["message_id"].to_numpy()] += 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (delivery_counts == 1).all() and peak_bytes < 5 * n_messages
