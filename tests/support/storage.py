"""Helpers for inspecting output files and injecting write failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from aerotally.sinks.folder import OutputFolder


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``. Fails if there are no files."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes
    return mtimes


@contextmanager
def stop_while_writing(name_ending: str) -> Iterator[None]:
    """Expect a write to a table whose name ends with ``name_ending`` and fail it after one row."""
    original_write = OutputFolder.write

    def write_with_failure(folder, name, df):
        if not name.endswith(name_ending):
            return original_write(folder, name, df)
        original_write(folder, name, df.limit(1))
        Path(folder.path_of(name), "_SUCCESS").unlink()
        raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(OutputFolder, "write", write_with_failure)
        yield
