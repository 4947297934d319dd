"""A versioned warehouse of Parquet tables with atomic multi-table commits.

Spark writes each table to a new folder under ``data/``. Readers never list that folder: they
use the latest manifest under ``versions/``, a small JSON file that lists the folders of every
table. A version is committed by renaming that one file. Output from a failed or killed run is
therefore never visible, and readers of earlier versions are unaffected, since published data is
never modified or deleted.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from postalmanac.errors import PublishConflictError, TableNotFoundError
from postalmanac.filesystem import FileSystem
from postalmanac.sinks.scratch import new_shared_folder

_PART_COLUMN = "table_part"
_DEFAULT_PART = "all"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, the folders of each partition, and the referenced tables.

    ``n_rows`` is only set for a table that was written in full by a single write.
    """

    schema: dict[str, Any]
    parts: dict[str, list[str]]
    references: dict[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    n_rows: int | None = None


@dataclass
class Version:
    """A consistent snapshot of a warehouse. Version 0 is the initial, empty state."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, StoredTable]
    properties: dict[str, Any]

    def folders(
        self, name: str, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return the data paths of a table or the given partitions, readable by any tool."""
        if name not in self.tables:
            raise TableNotFoundError(f"{self.root} has no table '{name}'")
        folders_by_key = self.tables[name].parts
        keys = (
            folders_by_key
            if partitions is None
            else folders_by_key.keys() & set(map(str, partitions))
        )
        return [
            f"{self.root}/{folder}"
            for key in sorted(keys)
            for folder in folders_by_key[key]
        ]

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        folders = self.folders(name, partitions)
        table = self.tables[name]
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.format(table.file_format).load(folders)

    def create_views(self) -> None:
        """Register every table in this version as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(f"`{name.replace('`', '``')}`")


@dataclass
class Draft(Version):
    """The next version, not yet committed. Different tables may be written concurrently."""

    folder: str

    def write(
        self,
        name: str,
        df: DataFrame,
        references: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Create or overwrite the table."""
        folder = self._new_folder()
        observation = Observation()
        observed_df = df.observe(observation, expr("count(*) AS n_rows"))
        observed_df.write.format(file_format).save(f"{self.root}/{folder}")
        self.tables[name] = StoredTable(
            schema=df.schema.jsonValue(),
            parts={_DEFAULT_PART: [folder]},
            references=dict(references or {}),
            file_format=file_format,
            n_rows=observation.get["n_rows"],
        )

    def append(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Append rows to the table, creating it if it does not exist.

        ``partition_expr`` must evaluate to a number or date, and be the same on every call.
        """
        partitions = self._parts(name)
        for key, folder in self._write_parts(df, partition_expr).items():
            partitions[key] = [*partitions.get(key, []), folder]
        self.tables[name] = StoredTable(df.schema.jsonValue(), partitions)

    def replace_parts(self, name: str, df: DataFrame, partition_expr: Column) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched."""
        new_partitions = {
            key: [folder]
            for key, folder in self._write_parts(df, partition_expr).items()
        }
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), self._parts(name) | new_partitions
        )

    def withdraw(self, names: Iterable[str]) -> None:
        """Drop the tables from this version, if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def _new_folder(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex[:12]}"

    def _parts(self, name: str) -> dict[str, list[str]]:
        return dict(self.tables[name].parts) if name in self.tables else {}

    def _write_parts(
        self, df: DataFrame, partition_expr: Column | None
    ) -> dict[str, str]:
        folder = self._new_folder()
        path = f"{self.root}/{folder}"
        if partition_expr is None:
            df.write.parquet(path)
            return {_DEFAULT_PART: folder}
        rebalanced_df = df.withColumn(_PART_COLUMN, partition_expr).hint(
            "rebalance", _PART_COLUMN
        )
        rebalanced_df.write.partitionBy(_PART_COLUMN).parquet(path)
        return {
            name.removeprefix(f"{_PART_COLUMN}="): f"{folder}/{name}"
            for name in FileSystem(self.spark, path).names(path)
        }


class Warehouse:
    """The published tables under ``root``, which may be on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._newest_seen = 0

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to a new, empty one in scratch storage."""
        return cls(spark, root or new_shared_folder(spark, "warehouse"))

    def version_numbers(self) -> list[int]:
        manifests = self._files.names(f"{self.root}/versions")
        return [int(name.removesuffix(".json")) for name in manifests]

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._manifest_path(number)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Version(self.spark, self.root, number, tables, manifest["properties"])

    def current(self) -> Version:
        """Return the latest version. Read related tables from one snapshot for consistency."""
        number = self._newest_seen or max(self.version_numbers(), default=0)
        while self._files.exists(self._manifest_path(number + 1)):
            number += 1
        self._newest_seen = number
        return self.version(number)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in a new version and return the published data."""
        with self.publishing() as draft:
            draft.write(name, df)
        return draft.read(name)

    def create_missing(self, schemas: Mapping[str, StructType]) -> None:
        """Publish an empty table for each name in ``schemas`` that does not exist yet."""
        if schemas.keys() - self.current().tables.keys():
            with self.publishing() as draft:
                for name, schema in schemas.items():
                    draft.tables.setdefault(name, StoredTable(schema.jsonValue(), {}))

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft based on the current version and commit it on success.

        On error, roll back by deleting the files that the draft wrote.
        """
        base = self.current()
        folder = f"data/{base.number + 1:010d}-{uuid.uuid4().hex}"
        draft = Draft(
            self.spark, self.root, base.number + 1, base.tables, base.properties, folder
        )
        staged_manifest_path = f"{self.root}/{folder}/manifest.json"
        try:
            yield draft
            tables = {
                name: asdict(table) for name, table in sorted(draft.tables.items())
            }
            manifest = {"properties": draft.properties, "tables": tables}
            self._files.write_text(staged_manifest_path, json.dumps(manifest, indent=1))
        except Exception:
            self._files.discard(f"{self.root}/{folder}")
            raise
        self._files.make_folder(f"{self.root}/versions")
        try:
            self._files.rename(staged_manifest_path, self._manifest_path(draft.number))
        except FileExistsError as error:
            self._files.discard(f"{self.root}/{folder}")
            raise PublishConflictError(
                f"{self.root} changed during this run"
            ) from error

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so filters on the leading column skip most Parquet pages."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
