"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(
    owner: object, method: str, when: Callable[..., bool] | None = None
) -> Iterator:
    """Inject a failure after a ``method`` call whose arguments satisfy ``when``; assert the block raises."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if when is None or when(*args, **kwargs):
            raise RuntimeError(FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, call_then_raise)
        yield


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet part files in a directory. File names change on every rewrite."""
    files = set(Path(directory).rglob("part-*.parquet"))
    assert files, f"nothing was written to {directory}"
    return files
