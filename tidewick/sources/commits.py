"""Atomic output commits: readers see either the old results or the new ones, never a mix.

Each run writes to its own directory, then adds a small manifest to ``_commits`` listing the active directories.
An incomplete run writes no manifest, so its files are never read. Nothing is overwritten or deleted:
``superseded`` lists what a retention policy may clean up. Only one writer per path is supported at a time.
"""

import bisect
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidewick.sources.files import (
    create_text_atomically,
    list_entry_names,
    exists,
    read_text,
)
from tidewick.workspace import make_temp_path


@dataclass(frozen=True)
class VersionedOutput:
    """Versioned run outputs under ``path``, tracked by a commit log."""

    spark: SparkSession
    path: str

    def folders(self) -> list[str]:
        """Return the directories in the current version, oldest first, or an empty list before the first commit."""
        return [f"{self.path}/{name}" for name in self._latest()[1]]

    def current(self) -> str:
        """Return the directory of the latest committed run."""
        run_dirs = self.folders()
        if not run_dirs:
            raise FileNotFoundError(f"no complete run in {self.path}")
        return run_dirs[-1]

    def superseded(self) -> list[str]:
        """Return the directories of replaced runs and of uncommitted runs superseded by a later commit."""
        version, active_runs = self._latest()
        runs = (
            name
            for name in list_entry_names(self.spark, self.path)
            if name.startswith("run-")
        )
        return [
            f"{self.path}/{name}"
            for name in runs
            if name not in active_runs and int(name.split("-")[1]) <= version
        ]

    @contextmanager
    def commit(self, keep: int | None = 0) -> Iterator[str]:
        """Yield a new run directory and commit it if the block succeeds.

        The new version retains the first ``keep`` active directories (all for ``None``) and appends the new one.
        """
        version, active_runs = self._latest()
        run_name = f"run-{version + 1:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{run_name}"
        create_text_atomically(
            self.spark,
            self._record(version + 1),
            json.dumps({"folders": [*active_runs[:keep], run_name]}),
        )

    def _latest(self) -> tuple[int, list[str]]:
        """Return the latest version and its directory names.

        Versions are consecutive, so an exponential search finds the latest without listing every manifest.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._record(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return version, (
            json.loads(read_text(self.spark, self._record(version)))["folders"]
            if version
            else []
        )

    def _record(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"


@contextmanager
def publish(spark: SparkSession, output_dir: str | None, label: str) -> Iterator[str]:
    """Yield a directory for a job's outputs, which replace those of earlier runs once the block succeeds.

    If ``output_dir`` is not set, outputs go to a new directory in the shared workspace, named after ``label``.
    """
    with VersionedOutput(
        spark, output_dir or make_temp_path(spark, label)
    ).commit() as run_dir:
        yield run_dir
