"""Versioned output folders.

A job writes its tables into a new ``v000001``-style subfolder and commits by writing ``manifest.json`` last.
Readers use the latest version that has a manifest, so a failed or interrupted job leaves the previous
output in place, and nothing is ever overwritten. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gapfold.errors import StorageError
from gapfold.runtime import map_concurrently
from gapfold.sources import files

# RFC 4180 quoting that preserves whitespace and line breaks inside cells.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Version:
    """One version of an output. It remains a draft until :meth:`commit` writes its manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: dict[str, str] = {}

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def committed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/manifest.json")

    @cached_property
    def manifest(self) -> dict:
        return files.read_json(self.spark, f"{self.path}/manifest.json")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads the written files."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        self._written[name] = df.schema.toNullable().toDDL()
        return self.read(name).select(*df.columns) if partition_by else self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV part files and return a DataFrame that reads them."""
        path = f"{self.path}/{name}"
        df.write.options(**CSV_OPTIONS).csv(path)
        return (
            self.spark.read.schema(df.schema)
            .options(multiLine=True, **CSV_OPTIONS)
            .csv(path)
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table using the schema it was written with."""
        schema = self._written.get(name) or self.manifest["tables"].get(name)
        if schema is None:
            raise StorageError(f"{self.path} holds no table named {name}")
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def commit(self, **details: object) -> Version:
        """Make the version visible to readers, recording ``details`` in its manifest."""
        files.create_json(
            self.spark,
            f"{self.path}/manifest.json",
            {**details, "tables": self._written},
        )
        return self


class Output:
    """An output folder with one subfolder per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _numbers(self) -> list[int]:
        names = files.list_dir(self.spark, self.folder)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))

    def version(self, number: int) -> Version:
        return Version(self.spark, f"{self.folder}/v{number:06d}")

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        newest_first = map(self.version, reversed(self._numbers()))
        return next((version for version in newest_first if version.committed), None)

    def current(self) -> Version:
        """Return the latest committed version, raising ``StorageError`` if there is none."""
        version = self.latest()
        if version is None:
            raise StorageError(f"nothing is published in {self.folder}")
        return version

    def read_all(self, name: str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        paths = [
            f"{version.path}/{name}"
            for version in map(self.version, self._numbers())
            if version.committed
        ]
        return self.spark.read.schema(self.current().manifest["tables"][name]).parquet(
            *paths
        )

    def draft(self, supersede: bool = True) -> Version:
        """Start the next version. Raise ``StorageError`` if one is already published and ``supersede`` is false."""
        if not supersede and self.latest() is not None:
            raise StorageError(
                f"{self.folder} is already published; pass force to supersede it"
            )
        return self.version(max(self._numbers(), default=0) + 1)

    def publish(self, tables: Mapping[str, DataFrame], **details: object) -> Version:
        """Write ``tables`` as the next version and commit it."""
        version = self.draft()
        version.write_all(tables)
        return version.commit(**details)
