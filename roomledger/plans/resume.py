"""Checkpointing that lets long-running jobs resume after an interrupted attempt."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from roomledger.sources.database import Database, StoredTable
from roomledger.sources.files import Location
from roomledger.sources.release import Release
from roomledger.sources.schemas import LOG_SCHEMAS

log = logging.getLogger(__name__)


class ReleaseCheckpoint:
    """Tracks which tables of a release have been written, so that a retry can skip them.

    Checkpoints are reused only if the release, input files and parameters all match.
    Inputs passed as DataFrames can't be fingerprinted, so they are always reprocessed.
    """

    def __init__(
        self,
        release: Release,
        db: Database,
        *,
        logs: Sequence[str] = (),
        **parameters: object,
    ):
        self._release = release
        # Request logs grow continuously, so exclude those this run doesn't read from the fingerprint.
        input_tables = [
            table
            for name, table in db.stored.items()
            if name in logs or name not in LOG_SCHEMAS
        ]
        file_stamps = sorted(
            Location(db.spark, path).stamp()
            for table in input_tables
            for path in table.paths
        )
        dataframe_nonces = [release.new_path(name) for name in db.frames]
        fingerprint = json.dumps(
            [file_stamps, dataframe_nonces, logs, parameters],
            default=str,
            sort_keys=True,
        )
        self._folder = f"_progress/v{release.version}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"

    def once(self, step: str, write_fn: Callable[[], StoredTable]) -> StoredTable:
        """Return the step's checkpointed table if there is one; otherwise call `write_fn` and checkpoint its result."""
        marker = self._release.folder / f"{self._folder}/{step}.json"
        if marker.exists():
            log.info("keeping %s from an earlier attempt", step)
            return StoredTable(**marker.read_json())
        stored_table = write_fn()
        marker.create_json(vars(stored_table))
        return stored_table

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of `build_fn` as a table of the release, unless already checkpointed, and read it back."""
        release = self._release
        release.tables[name] = self.once(name, lambda: release.write(name, build_fn()))
        return release.tables[name].read(release.spark)
