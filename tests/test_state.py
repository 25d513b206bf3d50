"""Tests that monitor state matches a plain bounded queue and stays bounded across restarts."""

import statistics
from collections import Counter
from itertools import batched

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.sources.topics import open_table_topic
from hearthcast.streaming import state
from hearthcast.streaming.monitors import ErrorMonitor, PriceSummary, SenderDashboards
from tests.support import add_messages, message

_MESSAGES = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 2), st.integers(0, 5)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=40, deadline=None, database=None)
@given(_MESSAGES, st.integers(3, 9))
def test_chunked_compaction_keeps_latest_rows_and_total_counts(messages, chunk_size):
    rows = [
        dict(
            has_key=True,
            key=key,
            topic_partition=n % 2,
            outcome=outcome,
            is_recent=outcome == 0,
            n=1,
            n_new=1,
        )
        | dict(first_offset=n, next_offset=n + 1, micros=micros, message_id=n)
        for n, (key, outcome, micros) in enumerate(messages)
    ]
    result = state.compact_rows(
        [
            state.compact_rows([pd.DataFrame(chunk)], 3)
            for chunk in batched(rows, chunk_size)
        ],
        3,
    )
    for key in (0, 1):
        usable = sorted(
            (row["micros"], row["message_id"])
            for row in rows
            if row["key"] == key and row["is_recent"]
        )
        recent = result[result["is_recent"] & (result["key"] == key)]
        assert list(zip(recent["micros"], recent["message_id"])) == usable[::-1][:3]
    assert result.groupby(["key", "outcome"])["n"].sum().to_dict() == Counter(
        msg[:2] for msg in messages
    )


def test_state_store_stays_bounded_across_restarts(spark, tmp_path):
    file_counts, prices = [], []
    for run in range(12):
        events = [(run * 7 % 12 * 1000 + n, run * 150 + n) for n in range(150)]
        add_messages(
            tmp_path,
            "topic",
            [message(offset, {"prediction": ts}, seconds=ts) for ts, offset in events],
        )
        summary = PriceSummary(spark, str(tmp_path / "out"))
        summary.run(open_table_topic(spark, str(tmp_path), "topic"))
        prices = sorted(prices + [ts for ts, _ in events])
        assert summary.stats().first() == (
            len(prices),
            statistics.mean(prices[-100:]),
            prices[-1],
            prices[-100],
        )
        file_counts.append(
            sum(path.is_file() for path in (tmp_path / "out").rglob("*"))
        )
    assert max(file_counts[9:]) <= max(file_counts[:9])
    state_df = spark.read.format("statestore").load(str(tmp_path / "out/checkpoint"))
    assert (
        state_df.count() == state.NUM_SALTS
        and state_df.where("size(value.groupState.n) > 101").isEmpty()
    )
    assert spark.conf.get("spark.sql.streaming.minBatchesToRetain") == "100"


def test_long_values_keep_full_precision(spark, tmp_path):
    large_id = 2**62 + 1
    payload = {"id": large_id, "actual_price": 1, "predicted_price": 1, "prediction": 5}
    add_messages(
        tmp_path,
        "topic",
        [
            message(1, payload, sender=large_id),
            message(2, "{}", sender=None),
            message(3, "?"),
        ],
    )
    monitor, dashboards = (
        cls(spark, str(tmp_path / cls.__name__))
        for cls in (ErrorMonitor, SenderDashboards)
    )
    for job in (monitor, dashboards):
        job.run(open_table_topic(spark, str(tmp_path), "topic"))
    assert [row.id for row in monitor.series().collect()] == [large_id]
    assert {row.sender_id: row.last_price for row in dashboards.stats().collect()} == {
        large_id: 5,
        None: 0,
    }
