"""Versioned outputs with atomic commits, so an interrupted job never exposes partial results.

Data is first written to a new subdirectory. A small numbered version file is created last and
lists the subdirectories that make up the output; readers use the highest version. Each output
supports a single writer at a time. A job cleans up its own superseded versions but never deletes
data written by earlier runs.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.session import map_concurrently
from starmill.storage.filesystem import Folder

RETAINED_VERSIONS = 10
MAX_PARTS = 16


@dataclass(frozen=True)
class Version:
    """A version manifest. `parts` maps each data directory to its size in bytes, oldest first."""

    number: int
    parts: dict[str, int]
    facts: dict

    @property
    def file_name(self) -> str:
        return f"_version-{self.number:012d}.json"


class PublishedFolder:
    """A versioned directory that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._recent: list[Version] = []

    def exists(self) -> bool:
        return bool(self._version_files())

    def current(self) -> Version:
        files = self._version_files()
        if not files:
            raise FileNotFoundError(f"Nothing has been published at {self.folder.path}")
        return Version(**json.loads(self.folder.read_text(files[-1])))

    def fact(self, key: str):
        """Return a metadata value from the current version, or None if it is absent."""
        return self.current().facts.get(key) if self.exists() else None

    def paths(self, version: Version | None = None) -> list[str]:
        """Return the data directories of `version`, which defaults to the current version."""
        return [self.folder.child(part) for part in (version or self.current()).parts]

    def publish(
        self,
        write_fn: Callable[[str], object],
        *,
        keep: dict[str, int] | None = None,
        **metadata,
    ) -> str:
        """Call `write_fn` on a new data directory, commit it as a new version and return its path.

        The new directory replaces all current parts except those in `keep`.
        """
        part = self.folder.reserve("data")
        write_fn(self.folder.child(part))
        self._commit({**(keep or {}), part: self.folder.size(part)}, metadata)
        return self.folder.child(part)

    def record(self, **metadata) -> None:
        """Publish a version that has metadata but no data."""
        self._commit({}, metadata)

    def _commit(self, parts: dict[str, int], metadata: dict) -> None:
        version = Version(
            self.current().number + 1 if self.exists() else 1, parts, metadata
        )
        self.folder.create_text(version.file_name, json.dumps(asdict(version)))
        self._recent = [*self._recent, version][-RETAINED_VERSIONS:]
        referenced = (
            name
            for retained in self._recent
            for name in (retained.file_name, *retained.parts)
        )
        self.folder.discard_own(keep={name.split("/")[0] for name in referenced})

    def _version_files(self) -> list[str]:
        return self.folder.names("_version-*.json")


class PublishedTable(PublishedFolder):
    """A versioned Parquet table. Versions can record a batch id to make replays idempotent."""

    def read(self) -> DataFrame:
        return self._scan(self.current())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame that reads the new version."""
        self.publish(df.write.parquet, **self._next_facts(df, batch_id))
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None, **metadata) -> None:
        """Append `df` and commit `metadata` with it, unless `batch_id` was already applied."""
        if self.has_applied(batch_id):
            return
        existing_parts = self.current().parts if self.exists() else {}
        self.publish(
            df.write.parquet,
            keep=existing_parts,
            **self._next_facts(df, batch_id) | metadata,
        )
        if len(existing_parts) >= MAX_PARTS:
            self._compact()

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether `batch_id` was already applied. Assumes ids increase monotonically."""
        last_batch_id = self.fact("batch")
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def _scan(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.facts["schema"])
        return self.spark.read.schema(schema).parquet(*self.paths(version))

    def _next_facts(self, df: DataFrame, batch_id: int | None) -> dict:
        metadata = self.current().facts if self.exists() else {}
        batch_metadata = {} if batch_id is None else {"batch": batch_id}
        return metadata | batch_metadata | {"schema": df.schema.jsonValue()}

    def _compact(self) -> None:
        """Compact all parts starting at the oldest one no larger than its successors combined.

        This limits write amplification: a row is rewritten only when its part doubles in size.
        """
        version = self.current()
        parts = list(version.parts.items())
        sizes = list(version.parts.values())
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        if (start := next(candidates, None)) is not None:
            compacted_df = self._scan(replace(version, parts=dict(parts[start:])))
            self.publish(
                compacted_df.write.parquet, keep=dict(parts[:start]), **version.facts
            )


def current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current data directories at `path`, or `[path]` if nothing is published there."""
    output = PublishedFolder(spark, path)
    return output.paths() if output.exists() else [path]


def publish_tables(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the table `<output>/<name>` for each entry and return the published tables."""

    def overwrite_table(name: str) -> DataFrame:
        return PublishedTable(spark, f"{output}/{name}").replace(tables[name])

    return dict(zip(tables, map_concurrently(spark, overwrite_table, tables)))
