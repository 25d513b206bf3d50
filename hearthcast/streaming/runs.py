"""Start, time-limit, pause and gracefully stop streaming queries.

``StreamingQuery.stop`` interrupts whatever the query is doing. A :class:`Run` first pauses the source,
waits for the in-flight micro-batch to commit, and stops the query once it is idle.
"""

import json
import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from hearthcast.sources.topics import EARLIEST, HOLD_KEY, Topic
from hearthcast.storage import Files, cached, temporary_folders

log = logging.getLogger(__name__)

CLEAN = "clean"
FORCED = "forced"
FAILED = "failed"

# Default time to wait for the in-flight micro-batch when stopping a query.
TIMEOUT_SECONDS = 600

# Approximate decoding and scoring throughput per core.
MESSAGES_PER_CORE_SECOND = 30_000

# Target micro-batch durations for backlog processing and for a long-running service.
# In a time-limited run, the target is capped at a fraction of the limit.
BACKLOG_BATCH_SECONDS = 120
SERVICE_BATCH_SECONDS = 3
TIMED_BATCH_SHARE = 0.1

# Query status polling intervals: near termination, and during normal operation.
_POLL_SECONDS = 0.02
_WATCH_SECONDS = 0.25

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger, time limit and micro-batch size settings for a stream.

    By default the query processes the topic's backlog and terminates. With ``follow`` it polls for new data
    every ``interval_seconds``. In both modes, no new micro-batch starts after ``seconds``, if set.
    The in-flight micro-batch completes, so even the shortest run makes progress. ``max_messages`` is an
    approximate limit on the micro-batch size.
    """

    follow: bool = False
    seconds: float | None = None
    interval_seconds: float = 1
    max_messages: int | None = None

    def stream(self, topic: Topic, folder: str, start: str = EARLIEST) -> DataFrame:
        """Read ``topic`` as a stream, rate-limited for this schedule, for a query checkpointed in ``folder``."""
        batch_seconds = SERVICE_BATCH_SECONDS if self.follow else BACKLOG_BATCH_SECONDS
        if self.seconds is not None:
            batch_seconds = min(batch_seconds, TIMED_BATCH_SHARE * self.seconds)
        capacity = (
            topic.spark.sparkContext.defaultParallelism
            * MESSAGES_PER_CORE_SECOND
            * batch_seconds
        )
        return topic.stream(
            start,
            folder,
            max(1, round(min(capacity, self.max_messages or math.inf))),
            self.follow,
        )


UNTIL_DRAINED = Schedule()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


class Run(StreamingQueryListener):
    """A streaming query that resumes from its checkpoint in ``folder`` and stops at a micro-batch boundary.

    ``inputs`` are the source streams of ``writer``. The ``watch`` callback is invoked a few times per second
    while the query runs, and once more after ``outcome`` is set to ``clean``, ``forced`` or ``failed``.
    """

    def __init__(
        self,
        writer: DataStreamWriter,
        inputs: Sequence[DataFrame],
        folder: str,
        schedule: Schedule = UNTIL_DRAINED,
        settings: Mapping[str, object] | None = None,
        watch: Callable[["Run"], None] = lambda run: None,
    ):
        self.schedule = schedule
        self.outcome: str | None = None
        self.n_batches = 0
        self.n_messages = 0
        self.next_offsets: dict[int, int] = {}
        self.lost_offsets: dict[int, int] = {}
        self._session = inputs[0].sparkSession
        self._files = Files(self._session)
        self._watch = watch
        hold_metadata = [
            field.metadata
            for df in inputs
            for field in df.schema
            if HOLD_KEY in field.metadata
        ]
        self._holds = [
            metadata[HOLD_KEY] for metadata in hold_metadata if metadata[HOLD_KEY]
        ]
        self._can_hold = len(self._holds) == len(inputs)
        # Spark cannot drain a Python source in multiple micro-batches and then terminate on its own.
        self._ends_when_idle = bool(hold_metadata) and not schedule.follow
        self._last_batch = -1
        self._stop_after_batch: int | None = None
        self._force_at = math.inf
        self._error: BaseException | None = None
        self._lock = threading.RLock()
        self._news = threading.Event()
        self._ended = threading.Event()
        if schedule.follow:
            writer = writer.trigger(
                processingTime=f"{round(schedule.interval_seconds * 1000)} milliseconds"
            )
        elif not self._ends_when_idle:
            writer = writer.trigger(availableNow=True)
        with _override_session_settings(self._session, settings or {}):
            self.query = writer.option(
                "checkpointLocation", f"{folder}/checkpoint"
            ).start()
        self._run_id = self.query.runId
        self._due_at = time.monotonic() + (
            math.inf if schedule.seconds is None else schedule.seconds
        )
        self._session.streams.addListener(self)
        threading.Thread(
            target=self._supervise, name=f"run of {folder}", daemon=True
        ).start()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self._run_id:
            self._note_commit(event.progress)
            self._news.set()

    def onQueryTerminated(self, event) -> None:
        self._news.set()

    def _note_commit(self, progress: StreamingQueryProgress) -> None:
        """Record a commit. Offsets refer to the first source; lost offset counts are cumulative across restarts."""
        with self._lock:
            if (
                "addBatch" not in progress.durationMs
                or progress.batchId <= self._last_batch
            ):
                return
            end_offset = (
                json.loads(progress.json)["sources"][0]["endOffset"]
                if self._can_hold
                else {}
            )
            next_offsets, lost_offsets = (
                {int(k): v for k, v in end_offset.get(name, {}).items()}
                for name in ("next", "lost")
            )
            for partition, n_lost in lost_offsets.items() - self.lost_offsets.items():
                log.warning(
                    "In partition %d, %d offsets have expired unread so far",
                    partition,
                    n_lost,
                )
            self._last_batch, self.next_offsets, self.lost_offsets = (
                progress.batchId,
                next_offsets,
                lost_offsets,
            )
            self.n_messages += progress.numInputRows
            self.n_batches += 1

    def _supervise(self) -> None:
        try:
            self.outcome = self._await_end()
        except BaseException as error:
            self.outcome, self._error = FAILED, error
        try:
            self.query.stop()
            self._session.streams.removeListener(self)
            if (
                last_progress := self.query.lastProgress
            ) and last_progress.batchId > self._last_batch:
                for progress in self.query.recentProgress:
                    self._note_commit(progress)
            self._release()
            self._watch(self)
        finally:
            self._ended.set()

    def _await_end(self) -> str:
        poll_seconds = _POLL_SECONDS
        while not self.query.awaitTermination(0.001):
            self._watch(self)
            # Read the stop request before the status, so a paused source cannot have planned a micro-batch since.
            stop_after_batch = self._stop_after_batch
            status = self.query.status
            if time.monotonic() >= self._due_at and (
                status["isDataAvailable"] or _is_idle(status)
            ):
                # The first micro-batch, if any, has been planned by now.
                self.request_stop()
            is_drained = self._ends_when_idle and not status["isDataAvailable"]
            if _is_idle(status) and (is_drained or stop_after_batch is not None):
                break
            if (
                not self._can_hold
                and stop_after_batch is not None
                and self._last_batch > stop_after_batch
            ):
                # The in-flight micro-batch has committed, but this source cannot be paused, so cancel the next one.
                self._cut_short()
                break
            if time.monotonic() >= self._force_at:
                self._cut_short()
                return FORCED
            # The query goes idle just after a commit, so poll fastest then and back off otherwise.
            should_poll_fast = (
                self._news.wait(poll_seconds) or time.monotonic() >= self._due_at
            )
            self._news.clear()
            poll_seconds = (
                _POLL_SECONDS
                if should_poll_fast
                else min(2 * poll_seconds, _WATCH_SECONDS)
            )
        return CLEAN

    def _cut_short(self) -> None:
        """Cancel the query's jobs, which aborts the micro-batch at a safe point, never during a checkpoint write."""
        self._session.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs(self._run_id)
        with suppress(StreamingQueryException):
            while not (
                self.query.awaitTermination(_POLL_SECONDS)
                or _is_idle(self.query.status)
            ):
                pass

    def _hold(self) -> None:
        for path in self._holds:
            self._files.write_json(path, {})

    def _release(self) -> None:
        for path in self._holds:
            self._files.remove_own(path)

    def request_stop(self, timeout_seconds: float = TIMEOUT_SECONDS) -> None:
        """Request a graceful stop. A micro-batch that exceeds the timeout is cancelled and replayed by the next run."""
        with self._lock:
            self._force_at = min(self._force_at, time.monotonic() + timeout_seconds)
            if self._stop_after_batch is None and not self.outcome:
                self._hold()
                self._stop_after_batch = self._last_batch
                self._news.set()

    def stop(self, timeout_seconds: float = TIMEOUT_SECONDS) -> str:
        """Request a graceful stop and wait for termination."""
        self.request_stop(timeout_seconds)
        return self.finish()

    def finish(self) -> str:
        """Wait for termination and return ``outcome``. Re-raises any query failure."""
        try:
            self._ended.wait()
        except KeyboardInterrupt:
            self.request_stop()
            self._ended.wait()
            raise
        if self._error:
            raise self._error
        return self.outcome

    def wait_until(self, condition: Callable[[], object]) -> None:
        """Wait until ``condition`` is true or the run terminates. Re-raises any query failure."""
        while not condition():
            if self._ended.wait(_POLL_SECONDS):
                self.finish()
                return

    def confirm_started(self) -> None:
        """Wait until the query has finished initializing."""
        self.wait_until(
            lambda: not self.query.status["message"].startswith("Initializing")
        )

    def wait_for_offsets(self, end_offsets: Mapping[int, int]) -> None:
        """Wait until every partition is committed up to its offset in ``end_offsets``."""
        self._require_holds()
        self.wait_until(
            lambda: all(
                self.next_offsets.get(partition, 0) >= end
                for partition, end in end_offsets.items()
            )
        )

    @contextmanager
    def paused(self) -> Iterator[None]:
        """Let the in-flight micro-batch commit, then pause until the context exits. The query stays active."""
        self._require_holds()
        self._hold()
        try:
            self.wait_until(lambda: _is_idle(self.query.status))
            yield
        finally:
            with self._lock:
                if self._stop_after_batch is None:
                    self._release()

    def _require_holds(self) -> None:
        if not self._can_hold:
            raise ValueError(
                "This needs a stream that is read by offsets, on storage that Arrow can open."
            )


def _is_idle(status: Mapping) -> bool:
    return not status["isTriggerActive"] and status["message"].startswith("Waiting")


class StreamJob(ABC):
    """A streaming job that incrementally updates tables. Its checkpoint and tables are stored in ``folder``.

    Spark replays the last micro-batch after a failure, so ``update`` must be idempotent.
    """

    output_mode = "append"

    # Session settings applied at query startup.
    settings: Mapping[str, object] = {}

    # Whether ``update`` reads a micro-batch more than once. If so, it is cached to avoid repeated decoding.
    rereads_batch = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *topics: DataFrame) -> DataFrame:
        """Transform the input messages into the stream whose micro-batches are passed to ``update``."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_folders(self.spark):
            if self.rereads_batch:
                with cached(batch) as cached_df:
                    # Materialize the cache first, or concurrent stages would each decode the batch.
                    cached_df.count()
                    self.update(cached_df, batch_id)
            else:
                self.update(batch, batch_id)

    def start(
        self, *topics: Topic | DataFrame, schedule: Schedule = UNTIL_DRAINED
    ) -> Run:
        """Start the job on topics (read from their earliest offsets) or on streaming DataFrames of messages."""
        inputs = [
            (
                schedule.stream(source, self.folder)
                if isinstance(source, Topic)
                else source
            )
            for source in topics
        ]
        writer = (
            self.transform(*inputs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        return Run(writer, inputs, self.folder, schedule, self.settings)

    def run(
        self, *topics: Topic | DataFrame, schedule: Schedule = UNTIL_DRAINED
    ) -> None:
        self.start(*topics, schedule=schedule).finish()
