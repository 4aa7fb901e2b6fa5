"""A distributed lock that enforces a single writer per store across processes and machines."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tourledger.sources.files import Folder, Marker

LEASE_SECONDS = 60.0
_RETRY_DELAY_RANGE_SECONDS = (0.25, 1.0)


class StoreBusyError(TimeoutError):
    """Raised when a job times out waiting for another job to release the store's lock."""


class WriterLock:
    """A re-entrant, lease-based lock backed by files in the store.

    A writer creates its own lock file and then lists all lock files. It acquires the lock if no other
    lease is active; otherwise it deletes its file and retries. This requires only consistent listings, so
    it works on object stores. A heartbeat renews the holder's lease, which expires if the job is killed.
    """

    def __init__(
        self, folder: Folder, wait_seconds: float, lease_seconds: float = LEASE_SECONDS
    ):
        self._folder = folder
        self._wait_seconds = wait_seconds
        self._lease_seconds = lease_seconds
        self._threads = threading.RLock()
        self._held = False

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lock for the duration of a `with` block."""
        with self._threads:
            if self._held:
                yield
                return
            lock_file = self._acquire()
            stop_event = threading.Event()
            heartbeat = threading.Thread(
                target=self._keep_alive, args=(lock_file, stop_event), daemon=True
            )
            heartbeat.start()
            self._held = True
            try:
                yield
            finally:
                self._held = False
                stop_event.set()
                heartbeat.join()
                lock_file.remove()

    def _acquire(self) -> Marker:
        deadline = time.monotonic() + self._wait_seconds
        while True:
            name = f"{uuid.uuid4().hex}.claim"
            lock_file = self._folder.create_marker(f"_locks/{name}")
            lock_mtimes = self._folder.modification_times("_locks/*.claim")
            # Measure lease ages against the new lock file's mtime to avoid clock skew between machines.
            now = lock_mtimes.pop(name)
            if all(now - mtime > self._lease_seconds for mtime in lock_mtimes.values()):
                return lock_file
            lock_file.remove()
            if time.monotonic() >= deadline:
                raise StoreBusyError(f"another job is writing to {self._folder.uri}")
            time.sleep(random.uniform(*_RETRY_DELAY_RANGE_SECONDS))

    def _keep_alive(self, lock_file: Marker, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._lease_seconds / 4):
            lock_file.refresh()
