"""A versioned Parquet store with atomic multi-table transactions.

Overwriting Parquet in place loses the table if the job fails midway. Instead, every write goes to a
new directory, and a small versioned manifest lists the directories of each table. Committing the
next manifest is the only visible change, so readers see all of a transaction or none of it, and
no files are ever deleted.

    <root>/_versions/7.json
    <root>/dq_metrics/write=v7-3f9c.../part-*.parquet
    <root>/raw_records/write=v7-81ab.../batch_date=2025-06-05/part-*.parquet
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, lit, row_number

from feedcheck.operators.joins import exclude_keys
from feedcheck.session import apply_defaults, tune_shuffle_partitions
from feedcheck.sources.files import Location
from feedcheck.tables import Table

Dates = Collection[date] | None

# Key in `notes` for the latest row version of each table patched since its last full overwrite.
_ROW_VERSIONS = "row_versions"


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This transaction was not committed and is safe to retry."""


@dataclass(frozen=True)
class Part:
    """One Parquet directory of a table.

    Attributes:
        path: Relative to the table directory, or absolute if the part is `linked`.
        dates: Batch dates that the part may contain, or None if unknown.
        replaced: Batch dates whose rows are logically deleted from this part.
    """

    path: str
    linked: bool = False
    dates: list[str] | None = None
    replaced: list[str] = field(default_factory=list)

    def may_hold(self, iso_dates: Collection[str] | None) -> bool:
        """Return whether the part may contain current rows for any of `iso_dates` (any date if None)."""
        date_sets = [
            set(dates) for dates in (self.dates, iso_dates) if dates is not None
        ]
        return not date_sets or bool(
            set.intersection(*date_sets).difference(self.replaced)
        )


@dataclass
class Snapshot:
    """One version of a store. `notes` holds job metadata, such as the last assigned id."""

    spark: SparkSession
    root: str
    version: int
    parts: dict[str, list[Part]]
    notes: dict[str, Any]

    def may_hold(self, table: Table, dates: Dates = None) -> bool:
        """Return False if the manifest alone shows that the table is empty or has no rows for `dates`."""
        iso_dates = _to_iso_dates(dates)
        return any(part.may_hold(iso_dates) for part in self.parts.get(table.name, []))

    def read(self, table: Table, dates: Dates = None) -> DataFrame:
        """Read a table, optionally filtered by batch date. A table that was never written is empty."""
        iso_dates = _to_iso_dates(dates)
        parts = [
            part for part in self.parts.get(table.name, []) if part.may_hold(iso_dates)
        ]
        if table.versioned_by:
            df = _get_latest_rows(
                self._scan(table, parts), table, table.versioned_by, row_number()
            )
        elif self._row_version(table):
            # Unpatched rows have a null version. Keep ties, since linked files may contain duplicate keys.
            df = _get_latest_rows(
                self._scan(_with_version_column(table), parts),
                table,
                "version",
                F.rank(),
            )
        else:
            df = self._scan(table, parts)
        if iso_dates is not None:
            df = df.filter(_build_date_filter(iso_dates))
        if table.retired_by and self.may_hold(table.retired_by):
            df = exclude_keys(
                df, self.read(table.retired_by), table.retired_by.key, table.id_column
            )
        return df

    def _row_version(self, table: Table) -> int:
        return self.notes.get(_ROW_VERSIONS, {}).get(table.name, 0)

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        table_dir = f"{self.root}/{table.name}"
        path_groups = defaultdict(list)
        for part in parts:
            path = part.path if part.linked else f"{table_dir}/{part.path}"
            base_path = path.rpartition("/write=")[0] if table.partitioned else ""
            path_groups[base_path, tuple(part.replaced)].append(path)
        scans = []
        for (base_path, replaced), paths in path_groups.items():
            reader = self.spark.read.schema(table.ddl)
            if base_path:
                reader = reader.option("basePath", base_path)
            scan = tune_shuffle_partitions(reader.parquet(*paths)).selectExpr(
                *table.columns
            )
            scans.append(
                scan.filter(~_build_date_filter(replaced) | isnull("batch_date"))
                if replaced
                else scan
            )
        return reduce(DataFrame.union, scans) if scans else table.empty(self.spark)


@dataclass
class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads include the transaction's own writes.

    Threads may use it concurrently, as long as none reads a table that another is writing.
    """

    _written: dict[str, Table] = field(default_factory=dict)

    def append(self, table: Table, df: DataFrame, dates: Dates = None) -> DataFrame:
        """Append rows and return them as read back from storage. If given, `dates` must cover every row."""
        return self._add(table, self._write(table, df, dates))

    def patch(self, table: Table, df: DataFrame, dates: Dates = None) -> DataFrame:
        """Like `append`, but upsert by key. Rows are merged on read, which avoids rewriting entire dates."""
        version = self.notes.setdefault(_ROW_VERSIONS, {})[table.name] = (
            self._row_version(table) + 1
        )
        return self._add(
            table,
            self._write(
                _with_version_column(table),
                df.withColumn("version", lit(version)),
                dates,
            ),
        )

    def replace(self, table: Table, df: DataFrame, dates: Dates = None) -> DataFrame:
        """Overwrite the table, or only the given `dates`, with `df`. Return the written rows like `append`."""
        self.clear(table, dates)
        return self.append(table, df, dates)

    def link(self, table: Table, path: str) -> None:
        """Initialize a table from existing Parquet data, which is read in place and never modified."""
        self.parts[table.name] = [
            Part(Location(self.spark, path).absolute(), linked=True)
        ]

    def borrow(self, table: Table, snapshot: Snapshot) -> None:
        """Shallow-clone a table from another store, referencing its files in place like `link`."""
        table_dir = Location(self.spark, f"{snapshot.root}/{table.name}").absolute()
        self.parts[table.name] = [
            (
                part
                if part.linked
                else replace(part, path=f"{table_dir}/{part.path}", linked=True)
            )
            for part in snapshot.parts.get(table.name, [])
        ]
        if version := snapshot._row_version(table):
            self.notes.setdefault(_ROW_VERSIONS, {})[table.name] = version
        if table.retired_by:
            self.borrow(table.retired_by, snapshot)

    def fold(self, max_parts: int) -> None:
        """Compact each row-versioned table written in this transaction that has reached `max_parts` parts."""
        for table in list(self._written.values()):
            if (table.versioned_by or self._row_version(table)) and len(
                self.parts[table.name]
            ) >= max_parts:
                rebalance_columns = (
                    ["batch_date"] if "batch_date" in table.types else []
                )
                self.replace(
                    table, self.read(table).hint("rebalance", *rebalance_columns)
                )

    def clear(self, table: Table, dates: Dates = None) -> None:
        """Logically delete all rows, or only those of the given batch dates. Data files are not modified."""
        if dates is None:
            self.notes.get(_ROW_VERSIONS, {}).pop(table.name, None)
        existing_parts = [] if dates is None else self.parts.get(table.name, [])
        updated_parts = (
            _mark_dates_replaced(part, _to_iso_dates(dates)) for part in existing_parts
        )
        self.parts[table.name] = [part for part in updated_parts if part.may_hold(None)]

    def _add(self, table: Table, part: Part) -> DataFrame:
        self._written[table.name] = table
        self.parts[table.name] = [*self.parts.get(table.name, []), part]
        return self._scan(table, [part])

    def _write(self, table: Table, df: DataFrame, dates: Dates) -> Part:
        part = Part(f"write=v{self.version}-{uuid4().hex}", dates=_to_iso_dates(dates))
        writer = table.project(df).write
        if table.partitioned:
            writer = writer.partitionBy("batch_date")
        writer.parquet(f"{self.root}/{table.name}/{part.path}")
        return part


class Store:
    """A set of versioned tables under `root`. The first transaction creates the directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")

    def exists(self) -> bool:
        return self._manifest(1).exists()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, or of the latest version by default."""
        version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._manifest(version).read_text())
            if version
            else {"tables": {}, "notes": {}}
        )
        parts = {
            name: [_parse_manifest_part(**part) for part in entries]
            for name, entries in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, parts, manifest["notes"])

    def read(self, table: Table, dates: Dates = None) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table, dates)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(
            self.spark, self.root, base.version + 1, base.parts, base.notes
        )
        yield txn
        tables = {
            name: [asdict(part) for part in parts] for name, parts in txn.parts.items()
        }
        manifest = json.dumps({"tables": tables, "notes": txn.notes})
        try:
            self._manifest(txn.version).create_text(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job was writing to it"
            ) from error

    def unused_folders(self) -> list[str]:
        """List data directories left by earlier versions or failed writes and no longer referenced.

        They are safe to delete once no reader is using an earlier version. Directories of an
        in-progress transaction are never listed.
        """
        snapshot = self.snapshot()
        return sorted(
            f"{self.root}/{table}/{dir_name}"
            for table, parts in snapshot.parts.items()
            for dir_name in set(Location(self.spark, f"{self.root}/{table}").names())
            - {part.path for part in parts}
            if (version_match := re.match(r"write=v(\d+)-", dir_name))
            and int(version_match[1]) <= snapshot.version
        )

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version}.json")

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing every manifest.
        version, stride = 0, 1
        while stride:
            if self._manifest(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _parse_manifest_part(is_patch: bool = False, tier: int = 0, **fields: Any) -> Part:
    """Parse a manifest entry, dropping legacy fields. Reject unversioned patches, which would read as extra rows."""
    if is_patch:
        raise ValueError(
            "this store has patches without a version; compact it with the release that wrote them"
        )
    return Part(**fields)


def _with_version_column(table: Table) -> Table:
    return replace(table, types={**table.types, "version": "bigint"})


def _get_latest_rows(
    df: DataFrame, table: Table, version_column: str, rank_function: Column
) -> DataFrame:
    rank = rank_function.over(
        Window.partitionBy(*table.key).orderBy(desc(version_column))
    )
    return df.withColumn("_age", rank).filter("_age = 1").select(*table.columns)


def _to_iso_dates(dates: Dates) -> list[str] | None:
    return None if dates is None else sorted(day.isoformat() for day in dates)


def _build_date_filter(iso_dates: Collection[str]) -> Column:
    date_literals = ", ".join(f"date '{date.fromisoformat(day)}'" for day in iso_dates)
    return expr(f"batch_date in ({date_literals})" if iso_dates else "false")


def _mark_dates_replaced(part: Part, iso_dates: Collection[str]) -> Part:
    overlap = (
        set(iso_dates)
        if part.dates is None
        else set(iso_dates).intersection(part.dates)
    )
    return replace(part, replaced=sorted(overlap.union(part.replaced)))
