"""Publish sets of tables atomically as numbered versions, without modifying any published file.

Each write goes to its own directory, invisible to readers. A version is then committed through one small manifest,
``versions/<number>.json``, which lists the directories of all its tables. The highest number is the current version.
As a result, a failure at any point leaves readers a complete version, long-running queries keep their files, and no
directory is ever renamed into place, which is not atomic on an object store.

The directories hold plain Parquet, and ``Version.folders`` returns their paths for other tools.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimdesk.filesystem import FileSystem
from claimdesk.operators.frames import literal_frame
from claimdesk.scratch import unique_name
from claimdesk.sinks.warehouse import Warehouse, write_files
from claimdesk.sources.files import read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Contents:
    """A table's JSON schema and relative data directories: one per top-level partition, or one if unpartitioned."""

    schema: dict
    folders: list[str]

    def over(self, previous: "Contents") -> "Contents":
        """Merge these partitions into those of ``previous``, replacing any that match. No files are copied."""
        by_partition = {
            path.partition("/")[2]: path for path in [*previous.folders, *self.folders]
        }
        return replace(self, folders=sorted(by_partition.values()))


class VersionStore:
    """Versioned storage for one or more tables, under the warehouse directory ``name``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        # Spark skips underscore-prefixed directories, so reading the store as a table can't mix versions.
        self.data_folder = f"{warehouse.folder}/{name}/_data"
        self._versions = f"{warehouse.folder}/{name}/versions"
        self._files = FileSystem(self.spark, warehouse.folder)

    def latest_number(self) -> int:
        """Return the current version number, or 0 if there is none."""
        stems = (
            name.removesuffix(".json") for name in self._files.names(self._versions)
        )
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def open(self, number: int | None = None) -> "Version":
        """Load a version by number, defaulting to the current one."""
        number = self.latest_number() if number is None else number
        manifest_path = f"{self._versions}/{number}.json"
        if not self._files.exists(manifest_path):
            raise FileNotFoundError(f"There is no version {number} in {self._versions}")
        tables = {
            name: Contents(**contents)
            for name, contents in self._files.read_json(manifest_path).items()
        }
        return Version(self, number, tables)

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> Contents:
        """Stage data for a future version, like ``Table.stage``. It is invisible to readers until published."""
        # Use a partition-style name so that the directories of several writes can be read in one scan.
        write_dir = f"write={unique_name()}"
        path = f"{self.data_folder}/{write_dir}"
        schema = write_files(df, path, partition_by, rebalance)
        partitions = [
            f"{write_dir}/{name}" for name in self._files.names(path) if "=" in name
        ]
        return Contents(
            schema.jsonValue(), sorted(partitions) if partition_by else [write_dir]
        )

    def read(self, contents: Contents) -> DataFrame:
        """Read a table's data, whether staged or published."""
        schema = StructType.fromJson(contents.schema)
        if not contents.folders:
            return literal_frame(self.spark, [], schema)
        return read_parquet(
            self.spark, self.data_folder, schema, parts=contents.folders
        )

    def publish(self, tables: Mapping[str, Contents], after: int) -> "Version":
        """Make the tables current, all at once. Refuses if another writer has already followed up version ``after``."""
        temp_manifest = f"{self._versions}/_{unique_name()}"
        self._files.write_json(
            temp_manifest, {name: asdict(contents) for name, contents in tables.items()}
        )
        # A single file becomes visible atomically, even on an object store.
        self._files.move(temp_manifest, f"{self._versions}/{after + 1}.json")
        log.info("%s: version %d is now current", self.name, after + 1)
        return self.open(after + 1)


@dataclass(frozen=True)
class Version:
    """An immutable, published snapshot of a store's tables."""

    store: VersionStore
    number: int
    tables: dict[str, Contents]

    def __getitem__(self, table: str) -> DataFrame:
        return self.store.read(self.tables[table])

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's Parquet directories."""
        return [
            f"{self.store.data_folder}/{path}" for path in self.tables[table].folders
        ]
