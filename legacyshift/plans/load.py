"""Write the targets of a migration into a run of a table store, each once and only when asked for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from legacyshift.plans.migration import TARGET_TABLES, FleetMigration, GivenIds, MigrationConfig
from legacyshift.plans.sources import FleetSources
from legacyshift.sources.store import TableStore


class WrittenTargets(Mapping):
    """The six target tables of one run by name, as written.

    A table is built and written when it is first looked up, and then read back. Intermediates that
    several tables share are stored in the run as well. A table that an earlier attempt of the same run
    completed is read, not built again.
    """

    def __init__(self, store: TableStore, run_id: str, sources: FleetSources,
                 config: MigrationConfig | None = None, given: GivenIds | None = None):
        self.store = store
        self.run_id = run_id
        self.migration = FleetMigration(sources, config, stage=self._stage, given=given)
        self._tables: dict[str, DataFrame] = {}

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if name in TARGET_TABLES:
            return self.store.write_once(self.run_id, name, df)
        return self.store.stage(self.run_id, name, df)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TARGET_TABLES:
            raise KeyError(name)
        if name not in self._tables:
            if self.store.is_complete(self.run_id, name):
                self._tables[name] = self.store.read(name, self.run_id)
            else:
                self._tables[name] = self.store.write_once(self.run_id, name, self.migration.target(name))
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TARGET_TABLES)

    def __len__(self) -> int:
        return len(TARGET_TABLES)
