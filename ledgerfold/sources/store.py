"""A versioned store for job output, with atomic commits across multiple Parquet tables.

Data is only written to new folders, ``<table>/<release>-<random>``. A release becomes visible when its
manifest, ``_releases/<release>.json``, is created; it lists the folders that make up each table. If a run
stops before that commit, the previous release stays current. Files that readers may be using are never overwritten.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerfold.sources import files
from ledgerfold.sources.scratch import scratch_folder, scratch_scope, write_and_read

DELETED_COL = "_deleted"
MAX_PATCHES = 8
COMPACTION_THRESHOLD = 0.25
PARTS_PER_MERGE = 32

_log = logging.getLogger(__name__)


class Release:
    """A snapshot of all tables in a store. ``notes`` holds metadata, such as the last assigned ID."""

    def __init__(
        self, spark: SparkSession, folder: str, number: int, tables: dict, notes: dict
    ):
        self.spark = spark
        self.folder = folder
        self.number = number
        self.tables = tables
        self.notes = notes

    def has(self, name: str, column: str | None = None) -> bool:
        """Return whether the table exists and, if ``column`` is given, contains that column."""
        return name in self.tables and (
            column is None or column in self._schema(name).names
        )

    def paths(self, name: str) -> list[str]:
        """Return the table's base data folders, excluding patches."""
        return [f"{self.folder}/{part}" for part in self.tables[name]["parts"]]

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table with its patches applied, optionally filtered to the key values in ``only``.

        The filter is a semi join applied directly to each scan, to avoid shuffling the rest of the table.
        """
        table = self.tables[name]
        schema = self._schema(name)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.join(only, only.columns, "left_semi").select(*df.columns)
            )

        base_df = filter_by_keys(
            self.spark.read.schema(schema).load(self.paths(name), **table["options"])
        )
        if not table["patches"]:
            return base_df
        patches_df, latest_df = self._read_patches(
            name, table["patches"], filter_by_keys
        )
        unchanged_df = base_df.join(patches_df, table["key"], "left_anti")
        return (
            latest_df.where(f"NOT {DELETED_COL}")
            .select(*schema.names)
            .unionByName(unchanged_df)
        )

    def unused_folders(self) -> list[str]:
        """List the folders from earlier releases and failed runs that this release does not reference."""
        used = {
            part
            for table in self.tables.values()
            for part in (*table["parts"], *table["patches"])
        }
        unused = (
            set(files.list_subfolders(self.spark, self.folder))
            - used
            - set(self.notes.values())
        )
        release_matches = {
            part: re.fullmatch(r"\w+/(\d{8})-\w+", part) for part in unused
        }
        return sorted(
            f"{self.folder}/{part}"
            for part, match in release_matches.items()
            if match and int(match[1]) <= self.number
        )

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _read_patches(
        self,
        name: str,
        patches: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the filtered rows of the given patches, and the latest of those rows for each key."""
        reader = self.spark.read.schema(self._schema(name).add(DELETED_COL, "boolean"))
        patches_with_age = (
            reader.parquet(f"{self.folder}/{patch}").selectExpr("*", f"{age} AS _age")
            for age, patch in enumerate(reversed(patches))
        )
        patches_df = latest_df = row_filter(reduce(DataFrame.union, patches_with_age))
        if len(patches) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.tables[name]["key"]).orderBy("_age")
            )
            latest_df = patches_df.withColumn("_place", row_number).where("_place = 1")
        return patches_df, latest_df.drop("_age", "_place")

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])


class Draft(Release):
    """An uncommitted release. It reads its own writes, which other readers cannot see until it is published."""

    def replace(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``options`` can override the default Parquet format."""
        options = {"format": "parquet", **options}
        part = self._new_part(name)
        df.write.save(f"{self.folder}/{part}", **options)
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "options": options,
            "parts": [part],
            "patches": [],
        }
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed, and read back the appended rows."""
        if not self.has(name):
            return self.replace(name, df)
        self._require_fit(name, df)
        if self.tables[name]["patches"]:
            self.replace(name, self.read(name))
        part = self._new_part(name)
        appended_df = write_and_read(df, f"{self.folder}/{part}")
        self.tables[name]["parts"].append(part)
        self._merge_small_parts(name)
        return appended_df

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by key. A row whose optional ``_deleted`` column is true is a tombstone that deletes its key.

        Only these rows are written, as a merge-on-read patch, so a small batch does not rewrite a large table.
        Keys must be non-null, and a patch with duplicate keys raises ``ValueError``.
        """
        if DELETED_COL not in df.columns:
            df = df.withColumn(DELETED_COL, lit(False))
        if not self.has(name):
            self.replace(name, df.where(f"NOT {DELETED_COL}").drop(DELETED_COL))
            return
        self._require_fit(name, df.drop(DELETED_COL))
        table = self.tables[name]
        table["key"] = list(key)
        self._add_patch(name, df)
        if len(table["patches"]) > MAX_PATCHES:
            self._merge_patches(name)

    def expect(self, **settings: str) -> None:
        """Record the store's settings on first use, and raise ``ValueError`` if a later run uses different values."""
        for name, value in settings.items():
            if self.notes.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.folder} is kept with {name}={self.notes[name]!r}, not {value!r}"
                )

    def attachment(self, name: str) -> str:
        """Allocate a path for a non-table artifact, such as a model, and record it in ``notes[name]``."""
        self.notes[name] = self._new_part(name)
        return f"{self.folder}/{self.notes[name]}"

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"

    def _add_patch(self, name: str, df: DataFrame) -> None:
        table = self.tables[name]
        patch = self._new_part(name)
        counts_by_key = (
            write_and_read(df, f"{self.folder}/{patch}").groupBy(*table["key"]).count()
        )
        key_count, max_rows_per_key = counts_by_key.agg(
            F.count("*"), F.max("count")
        ).first()
        if key_count and max_rows_per_key > 1:
            raise ValueError(
                f"a patch of {name} has several rows for one value of {table['key']}"
            )
        table["patches"].append(patch)
        table.setdefault("patch_rows", {})[patch] = key_count

    def _merge_patches(self, name: str) -> None:
        """Rewrite the table if its patches reach the compaction threshold; otherwise merge recent small patches.

        Older patches with more rows than all later ones combined are skipped to limit write amplification.
        """
        table = self.tables[name]
        row_counts = [table["patch_rows"].get(patch, 0) for patch in table["patches"]]
        if "base_rows" not in table:
            table["base_rows"] = (
                self.spark.read.schema(self._schema(name))
                .parquet(*self.paths(name))
                .count()
            )
        if sum(row_counts) >= COMPACTION_THRESHOLD * table["base_rows"]:
            self.replace(name, self.read(name))
            return
        merge_start = next(
            (
                i
                for i in range(len(row_counts) - 2)
                if row_counts[i] <= sum(row_counts[i + 1 :])
            ),
            len(row_counts) - 2,
        )
        _, merged_df = self._read_patches(name, table["patches"][merge_start:])
        table["patches"] = table["patches"][:merge_start]
        table["patch_rows"] = dict(zip(table["patches"], row_counts))
        self._add_patch(name, merged_df)

    def _merge_small_parts(self, name: str) -> None:
        """Compact appended parts in tiers, ``PARTS_PER_MERGE`` at a time, to keep the part count low."""
        table = self.tables[name]
        count = table["appends"] = table.get("appends", 0) + 1
        while count % PARTS_PER_MERGE == 0:
            part = self._new_part(name)
            reader = self.spark.read.schema(self._schema(name))
            reader.parquet(*self.paths(name)[-PARTS_PER_MERGE:]).write.parquet(
                f"{self.folder}/{part}"
            )
            table["parts"][-PARTS_PER_MERGE:] = [part]
            count //= PARTS_PER_MERGE

    def _require_fit(self, name: str, df: DataFrame) -> None:
        if self.tables[name]["options"]["format"] != "parquet":
            raise ValueError(f"{name} is not a Parquet table and can only be replaced")
        stored_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema(name)
        }
        if dict(df.dtypes) != stored_dtypes:
            raise ValueError(
                f"{name} has the columns {stored_dtypes}, not {dict(df.dtypes)}"
            )


class Store:
    """A versioned output folder that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create a store on shared storage that is deleted on application exit."""
        return cls(spark, scratch_folder(spark))

    def current(self) -> Release:
        """Return the latest release as a snapshot that later commits do not affect.

        Release numbers are contiguous, so an exponential search finds it without listing all manifests.
        """
        number, stride = self._last_seen, 1
        while stride:
            if files.exists(self.spark, self._manifest(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        self._last_seen = number
        return self.release(number)

    def release(self, number: int) -> Release:
        """Load a release by number. Release 0 is the empty store."""
        if number == 0:
            return Release(self.spark, self.folder, 0, {}, {})
        return Release(
            self.spark,
            self.folder,
            **json.loads(files.read_text(self.spark, self._manifest(number))),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next release, and commit it if the block exits without an error.

        Intermediate tables materialized within the block are deleted on exit.
        """
        previous = self.current()
        draft = Draft(
            self.spark,
            self.folder,
            previous.number + 1,
            previous.tables,
            previous.notes,
        )
        with scratch_scope():
            yield draft
        manifest = {
            "number": draft.number,
            "tables": draft.tables,
            "notes": draft.notes,
        }
        files.create_text(
            self.spark, self._manifest(draft.number), json.dumps(manifest, indent=1)
        )
        _log.info(
            "published release %d of %s with %s",
            draft.number,
            self.folder,
            ", ".join(sorted(draft.tables)),
        )

    def _manifest(self, number: int) -> str:
        return f"{self.folder}/_releases/{number:08d}.json"
