"""Table directories, including the metadata needed to register a table in a new session."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from fixlake.runtime.storage import Location, as_literal_glob


@dataclass(frozen=True)
class TableDefinition:
    """A table's column DDL, partition columns and Parquet data subdirectory."""

    columns: str
    partition_columns: Sequence[str]
    rows: str = field(default_factory=lambda: f"rows-{uuid.uuid4().hex}")

    def __post_init__(self):
        # Spark deletes this directory on DROP TABLE, so only accept a dedicated data directory.
        if not re.fullmatch("rows-[0-9a-f]{32}", self.rows):
            raise ValueError(f"{self.rows!r} is not the name of a folder of rows")


@dataclass(frozen=True)
class Home:
    """A table's root directory, with its data and versioned definitions. The latest is current."""

    spark: SparkSession
    folder: str

    def definition(self) -> TableDefinition | None:
        """Return the current table definition, or None if the directory has no table."""
        paths = self._definitions()
        return (
            TableDefinition(**json.loads(self._at(paths[-1]).read_text()))
            if paths
            else None
        )

    def define(self, definition: TableDefinition) -> None:
        """Atomically commit ``definition`` as the current version."""
        temp_file = self._at(f"{self.folder}/draft-{uuid.uuid4().hex}")
        temp_file.write_text(json.dumps(asdict(definition), indent=2))
        temp_file.move_to(
            self._at(f"{self.folder}/table-{len(self._definitions()):09}.json")
        )

    def rows(self, definition: TableDefinition) -> Location:
        """Return the data directory for ``definition``."""
        return self._at(f"{self.folder}/{definition.rows}")

    def _definitions(self) -> list[str]:
        return self._at(f"{as_literal_glob(self.folder)}/table-*.json").matches()

    def _at(self, path: str) -> Location:
        return Location(self.spark, path)
