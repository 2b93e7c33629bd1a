"""Fault injection that crashes a job after data files are written but before the commit."""

import contextlib
import itertools
from collections.abc import Iterator
from unittest import mock

from shoptrail.sources.folders import HadoopFolder


class SimulatedCrash(BaseException):
    """A simulated process kill. Extends ``BaseException`` to bypass ``except Exception``."""


@contextlib.contextmanager
def stopping_after(
    commits: int, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Allow ``commits`` writes, then raise ``error`` before creating each later commit marker."""
    original_make_file = HadoopFolder.make_file
    attempts = itertools.count()

    def make_file_or_raise(folder: HadoopFolder, entry: str) -> None:
        if next(attempts) >= commits:
            raise error
        original_make_file(folder, entry)

    with mock.patch.object(HadoopFolder, "make_file", make_file_or_raise):
        yield
