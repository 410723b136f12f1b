"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from claimdesk.filesystem import FileSystem


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_move(
    number: int = 0, when: Callable[[str], bool] = lambda target: True
) -> Iterator[None]:
    """Allow ``number`` renames to targets matching ``when``, then raise ``Stopped`` on every later matching rename."""
    original_move = FileSystem.move
    call_counter = count()

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if when(target) and next(call_counter) >= number:
            raise Stopped(target)
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", move_or_fail):
        yield
