"""A lease-based FIFO lock in a shared folder that keeps concurrent runs from duplicating work.

The lock is only an optimization. If two runs ever hold it at once, conflict detection at commit
time still allows only one to succeed.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from tillhouse.sources.files import HadoopFileSystem

POLL_SECONDS = 0.2
RENEW_SECONDS = 10
# A lease not renewed within this timeout is assumed to belong to a failed run and is ignored.
EXPIRY_SECONDS = 60


@contextmanager
def turn(files: HadoopFileSystem, queue: str) -> Iterator[None]:
    """Acquire the lock by creating a numbered lease in `queue` and waiting for earlier leases."""
    owner_id = uuid4().hex
    # Sequence number 0 blocks other runs while this run chooses its own number.
    with _hold_lease(files, f"{queue}/{0:010}-{owner_id}"):
        max_sequence = max(
            (int(name.partition("-")[0]) for name in _list_active_leases(files, queue)),
            default=0,
        )
        lease_name = f"{max_sequence + 1:010}-{owner_id}"
        files.make_folder(f"{queue}/{lease_name}")
    with _hold_lease(files, f"{queue}/{lease_name}"):
        while any(name < lease_name for name in _list_active_leases(files, queue)):
            time.sleep(POLL_SECONDS)
        yield


def _list_active_leases(files: HadoopFileSystem, queue: str) -> list[str]:
    cutoff = time.time() - EXPIRY_SECONDS
    renewed_at = files.modified(queue)
    return [
        name for name in renewed_at if name[:10].isdigit() and renewed_at[name] > cutoff
    ]


@contextmanager
def _hold_lease(files: HadoopFileSystem, folder: str) -> Iterator[None]:
    """Create a lease folder, refresh its modification time periodically and remove it on exit."""
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(RENEW_SECONDS):
            files.touch(folder)

    files.make_folder(folder)
    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        files.remove_folder(folder)
