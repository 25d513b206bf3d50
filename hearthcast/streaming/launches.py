"""Registry of scorer launches, stored in the progress folder so any process can find and stop the active scorer.

Each launch claims the next sequence number with an atomic rename, so only one concurrent attempt succeeds.
While running, it publishes a heartbeat every second and polls for a stop request. A launch with no heartbeat for
``LEASE_SECONDS`` is considered dead. Clock skew between machines must stay well below that timeout.
"""

import logging
import time
import uuid
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from hearthcast.storage import Files
from hearthcast.streaming.runs import FAILED, Run

log = logging.getLogger(__name__)

# Grace period for in-flight work to finish and commit before a forced stop.
GRACE_SECONDS = 10

HEARTBEAT_SECONDS = 1
LEASE_SECONDS = 30

RUNNING, DIED = "running", "died"

_POLL_SECONDS = 0.05


class AlreadyRunningError(RuntimeError):
    """Raised when another scorer holds the lease on the progress folder."""


@dataclass(frozen=True)
class Status:
    """Status of a launch. ``state`` is ``running``, ``died``, or an outcome: ``clean``, ``forced`` or ``failed``."""

    launch: int
    state: str
    model_path: str | None
    renewed_at: float
    n_batches: int = 0
    n_messages: int = 0
    next_offsets: dict = field(default_factory=dict)
    lost_offsets: dict = field(default_factory=dict)


class Launches:
    def __init__(self, spark: SparkSession, folder: str):
        self.path = f"{folder}/launches"
        self.files = Files(spark)

    def folder(self, launch: int) -> str:
        return f"{self.path}/{launch:08d}"

    def status(self, launch: int | None = None) -> Status | None:
        """Return the status of a launch (the latest by default), or None if there are no launches."""
        launch = launch or int(self.files.last_child(self.path, "[0-9]*") or 0)
        if not launch:
            return None
        status = Status(**self._read_status(f"{self.folder(launch)}/status.json"))
        is_lease_expired = (
            status.state == RUNNING and time.time() - status.renewed_at > LEASE_SECONDS
        )
        return replace(status, state=DIED) if is_lease_expired else status

    def _read_status(self, path: str) -> dict:
        """Read a status file with retries, since file systems without atomic replace leave it briefly unreadable."""
        for backoff_seconds in (0.05, 0.2, 0.5, 1.3):
            with suppress(Py4JJavaError):
                return self.files.read_json(path)
            time.sleep(backoff_seconds)
        return self.files.read_json(path)

    def stop(self, grace_seconds: float = GRACE_SECONDS) -> Status | None:
        """Stop the active scorer, local or remote, and return its final status, or None if none was running."""
        status = self.status()
        if not status or status.state != RUNNING:
            return None
        self.files.publish_json(
            f"{self.folder(status.launch)}/stop.json", {"grace_seconds": grace_seconds}
        )
        while (status := self.status(status.launch)).state == RUNNING:
            time.sleep(_POLL_SECONDS)
        log.info(
            "Launch %d has ended (%s) after %d messages",
            status.launch,
            status.state,
            status.n_messages,
        )
        return status

    def claim(self, model_path: str | None = None) -> "Lease":
        """Acquire the lease for a new launch. The previous launch must have ended or let its lease expire."""
        previous = self.status()
        if previous and previous.state == RUNNING:
            raise AlreadyRunningError(
                f"Launch {previous.launch} in {self.path} is still running."
            )
        status = Status(
            previous.launch + 1 if previous else 1, RUNNING, model_path, time.time()
        )
        staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
        try:
            self.files.write_json(f"{staging_path}/status.json", asdict(status))
            self.files.rename_to_new(staging_path, self.folder(status.launch))
        except FileExistsError as exc:
            raise AlreadyRunningError(
                f"Launch {status.launch} in {self.path} has just been started."
            ) from exc
        finally:
            self.files.remove_own(staging_path)
        return Lease(self, status)


class Lease:
    """A launch's exclusive lease on the progress folder, renewed by heartbeats."""

    def __init__(self, registry: Launches, status: Status):
        self.launch = status.launch
        self._launches = registry
        self._status = status

    def _publish(self, **changes: object) -> None:
        self._status = replace(self._status, renewed_at=time.time(), **changes)
        self._launches.files.publish_json(
            f"{self._launches.folder(self.launch)}/status.json", asdict(self._status)
        )

    def give_up(self) -> None:
        """Mark the launch as failed when its query could not be started."""
        self._publish(state=FAILED)

    def watch(self, run: Run) -> None:
        """Publish the status of ``run`` and forward any stop request. A failed status write fails the run."""
        files = self._launches.files
        launch_folder = self._launches.folder
        is_heartbeat_due = time.time() - self._status.renewed_at >= HEARTBEAT_SECONDS
        if is_heartbeat_due and files.exists(launch_folder(self.launch + 1)):
            # The lease expired and a newer launch has taken over.
            run.request_stop(0)
        elif stop_request := files.read_published(
            f"{launch_folder(self.launch)}/stop.json"
        ):
            run.request_stop(stop_request["grace_seconds"])
        if is_heartbeat_due or run.outcome or run.n_batches > self._status.n_batches:
            progress = {
                name: getattr(run, name)
                for name in ("n_batches", "n_messages", "next_offsets", "lost_offsets")
            }
            self._publish(state=run.outcome or RUNNING, **progress)
