"""Directory-based table storage with atomic, idempotent writes.

Input files live in the data directory under ``NAME.parquet``, ``NAME.json`` or both. New files may land at any
time, but existing files are immutable. Jobs never copy the input up front. Instead, each write adds a *part*,

    WORK_DIR/NAME/part=<first>-<last>-<kind>.<label>/[day=<date>/]

and a table consists of its input plus its parts. ``last`` is the version of the write, and the part supersedes
all earlier versions from ``first`` onward. A part that supersedes input files records which ones, so files that
land later are still read.

A part is committed by renaming it once it is complete. An interrupted job therefore leaves the table
intact, and a write whose label is already committed is skipped. Each table supports only one writer
at a time.
"""

import json
import logging
import math
import re
from collections.abc import Callable, Collection, Iterable
from functools import cached_property, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, split_part

from moodtape.session import new_scratch_path
from moodtape.sources.days import DateRanges, date_of
from moodtape.sources.files import Folder, escape_glob
from moodtape.sources.tables import DELETED, PART_OPTIONS, Table

log = logging.getLogger(__name__)

FORMATS = ("parquet", "json")

# JSON input may use any ISO 8601 timestamp format. Timestamps without an offset are read as UTC.
INPUT_OPTIONS = {"timeZone": "UTC"}

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
PURGE = "purge"
COMPACT = "compact"

_LABEL = r"[\w.-]+"
_PART_NAME = re.compile(rf"part=(\d+)-(\d+)-([a-z]+)\.({_LABEL})")
_UNCOMMITTED_PREFIX = "unfinished-"
_POSITIONS_FILE = "_positions.json"


class Part(NamedTuple):
    """Metadata for a single write to a table."""

    table: str
    first: int
    last: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        """The part's path relative to the work directory."""
        return f"{self.table}/part={self.first:08d}-{self.last:08d}-{self.kind}.{self.label}"


class Position(NamedTuple):
    """A checkpoint of a table: its input files with their sizes, and its latest version."""

    files: dict[str, int]
    last: int = 0


Positions = dict[str, Position]
RowFilter = Callable[[DataFrame, int], DataFrame]


class _History(NamedTuple):
    """A table's committed parts, oldest first, and the next unused version number."""

    parts: list[Part]
    next_number: int

    @property
    def live(self) -> list[Part]:
        live_parts, superseded_from = [], math.inf
        for part in reversed(self.parts):
            if part.last < superseded_from:
                live_parts.append(part)
                superseded_from = part.first
        return live_parts[::-1]

    def newest(self, predicate: Callable[[Part], bool]) -> Part | None:
        return next(filter(predicate, reversed(self.parts)), None)


class Warehouse:
    """Reads and writes tables made up of input files in ``data_dir`` and parts in ``work_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data = Folder(spark, data_dir)
        self._work_dir = work_dir
        self._scratch_name = uuid4().hex
        self._last_scans: dict[str, dict[str, DataFrame]] = {}
        if not self.data.exists():
            raise FileNotFoundError(f"no data folder at {data_dir}")

    @cached_property
    def work(self) -> Folder:
        """The work directory. Without a ``work_dir``, a scratch path is allocated lazily on the first write."""
        self._work_dir = self._work_dir or new_scratch_path(
            self.spark, "work", self._scratch_name
        )
        return Folder(self.spark, self._work_dir)

    def exists(self, table: Table) -> bool:
        """Return whether the table has input files or has ever been written."""
        return bool(self._input_formats(table) or self.live_parts(table))

    def live_parts(self, table: Table) -> list[Part]:
        """Return the parts that have not been superseded, oldest first."""
        return self._history(table).live

    def read(self, table: Table, days: DateRanges | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. ``days`` filters a date-partitioned table."""
        history = self._history(table)
        dfs = self._read_input(table, self._notes(history), days)
        parts = history.live
        if table.key:
            if parts and not dfs:
                dfs = [self._read_parts(table, [parts.pop(0)], days)]
            df = self._united(table, dfs)
            if parts:
                df = _apply_upserts(
                    df, self._read_parts(table, parts, days, "part"), table.key
                )
            return df.filter(f"{DELETED} is not true").drop(DELETED)
        if parts:
            dfs.append(self._read_parts(table, parts, days))
        if table.fed_by and self.exists(table.fed_by):
            dfs.append(self.read(table.fed_by, days))
        return self._united(table, dfs)

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Stream all existing and future input and appended rows exactly once. Rewrites don't re-emit rows."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {"maxFileAge": "36500d"} | (
            {"maxFilesPerTrigger": max_files} if max_files else {}
        )

        def read_stream(
            folder: Folder, pattern: str, file_format: str, **extra_options: object
        ) -> DataFrame:
            path = f"{escape_glob(folder.root)}/{pattern}"
            return self.spark.readStream.load(
                path, file_format, table.ddl, **options, **extra_options
            )

        # Using a glob allows the path to be a file or a directory, or to not exist yet.
        streams = [
            read_stream(self.data, f"{table.name}[.]{fmt}", fmt, **INPUT_OPTIONS)
            for fmt in FORMATS
        ]
        append_glob = f"{{{','.join(source.name for source in table.with_feeder)}}}/part={'?' * 17}-{APPEND}.*"
        streams.append(
            read_stream(
                self.work,
                append_glob,
                table.format,
                recursiveFileLookup=True,
                **PART_OPTIONS,
            )
        )
        return reduce(DataFrame.unionByName, streams)

    def written(self, table: Table, label: str) -> DataFrame | None:
        """Return the rows of the committed write with this label, or None if there is none."""
        part = self._history(table).newest(lambda part: part.label == label)
        return part and self._read_parts(table, [part]).drop(DELETED)

    def positions(self, *tables: Table) -> Positions:
        """Return the tables' current positions. Capture these before reading, and record them with the output."""
        return {
            table.name: Position(
                self._files(self._scans(table).values()),
                max((part.last for part in self.live_parts(table)), default=0),
            )
            for requested_table in tables
            for table in requested_table.with_feeder
        }

    def noted(self, table: Table) -> Positions:
        """Return the positions most recently recorded with a write to the table."""
        return self._notes(self._history(table))

    def is_current(self, table: Table, *sources: Table) -> bool:
        """Return whether all ``sources`` are unchanged since their positions were recorded with the table."""
        recorded = self.noted(table)
        return bool(recorded) and all(
            recorded.get(name) == pos for name, pos in self.positions(*sources).items()
        )

    def changes(self, table: Table, since: Positions) -> tuple[DataFrame, set[str]]:
        """Return rows landed or appended after ``since``, regardless of event time, and the kinds of write made."""
        new_dfs, kinds = [], set()
        for source in table.with_feeder:
            last_seen_version = since[source.name].last
            parts = [
                part
                for part in self._history(source).parts
                if part.last > last_seen_version
            ]
            kinds |= {part.kind for part in parts}
            new_dfs += self._read_input(source, since)
            if appended_parts := [part for part in parts if part.kind == APPEND]:
                new_dfs.append(self._read_parts(source, appended_parts))
        return self._united(table, new_dfs), kinds

    def append(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append rows and return them as stored. An empty batch creates no part."""
        return self._write(table, df, APPEND, label, keep_empty=False)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        label: str | None = None,
        note: Positions | None = None,
    ) -> DataFrame:
        """Insert, update or (where ``deleted`` is true) delete rows by key. Keys must be unique in ``df``."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        return self._write(table, df, UPSERT, label, keep_empty=bool(note), note=note)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        label: str | None = None,
        keep_empty: bool = True,
        note: Positions | None = None,
    ) -> DataFrame:
        """Overwrite the table as last read with ``df``, and return the rows as stored.

        If ``keep_empty`` is false, an empty ``df`` leaves the table unchanged. The upstream table is never modified.
        """
        return self._write(
            table,
            df,
            REPLACE,
            label,
            0,
            keep_empty,
            self._as_last_read(table) | (note or {}),
        )

    def purge(
        self,
        table: Table,
        row_filter: RowFilter,
        rule: str,
        after_version: float = math.inf,
    ) -> None:
        """Rewrite an unkeyed table to keep only ``row_filter(df, version of the rule's last purge)``.

        The first purge writes a new snapshot. Later ones rewrite only data added since, or after ``after_version``.
        """
        history = self._history(table)
        last_purge = history.newest(
            lambda part: part.kind == PURGE and part.label.startswith(f"{rule}.")
        )
        parts = [
            part
            for part in history.live
            if not last_purge or part.last > min(last_purge.last, after_version)
        ]
        pending_dfs = self._read_input(table, self._notes(history))
        positions = self._as_last_read(table)
        if parts:
            pending_dfs.append(self._read_parts(table, parts))
        if pending_dfs:
            retained_df = row_filter(
                self._united(table, pending_dfs), last_purge.last if last_purge else 0
            )
            label = f"{rule}.{uuid4().hex}"
            first_version = parts[0].first if parts else None
            self._write(
                table,
                retained_df,
                PURGE,
                label,
                first_version if last_purge else 0,
                True,
                positions,
                history,
            )

    def compact(self, table: Table, max_parts: int = 32) -> None:
        """Compact the parts written since the last compaction or snapshot if there are more than ``max_parts``.

        Older rows are never rewritten, not even by upserts.
        """
        history = self._history(table)
        base_part = history.newest(lambda part: part.kind == COMPACT or part.first == 0)
        parts = [
            part for part in history.live if not base_part or part.last > base_part.last
        ]
        if len(parts) > max_parts:
            df = self._read_parts(table, parts, None, "part")
            df = _get_latest_per_key(df, table.key) if table.key else df
            self._write(
                table,
                df.hint("rebalance"),
                COMPACT,
                None,
                parts[0].first,
                history=history,
            )

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a job step unless a previous run has already completed it."""
        marker = f"_finished/{step}"
        if self.work.exists(marker):
            log.info("skipping %s, which an earlier run has finished", step)
            return
        action()
        self.work.touch(marker)

    def _history(self, table: Table) -> _History:
        """List the committed parts. Stores that rename by copying show both staging and final paths until done."""
        names = self.work.children(table.name) if self._work_dir else []
        uncommitted = {
            int(name.removeprefix(_UNCOMMITTED_PREFIX))
            for name in names
            if name.startswith(_UNCOMMITTED_PREFIX)
        }
        matches = filter(None, map(_PART_NAME.fullmatch, names))
        parts = [
            Part(table.name, int(match[1]), int(match[2]), match[3], match[4])
            for match in matches
        ]
        committed = sorted(
            (part for part in parts if part.last not in uncommitted),
            key=lambda part: part.last,
        )
        return _History(
            committed, 1 + max([0, *uncommitted, *(part.last for part in parts)])
        )

    def _notes(self, history: _History) -> Positions:
        """Load the latest recorded positions. Every write except an append carries them forward."""
        part = history.newest(lambda part: part.kind != APPEND)
        if not (part and self.work.exists(path := f"{part.folder}/{_POSITIONS_FILE}")):
            return {}
        return {
            table: Position(*position)
            for table, position in json.loads(self.work.read_text(path)).items()
        }

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kind: str,
        label: str | None,
        first_version: int | None = None,
        keep_empty: bool = True,
        note: Positions | None = None,
        history: _History | None = None,
    ) -> DataFrame:
        if label and not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        history = history or self._history(table)
        if part := history.newest(lambda part: part.label == label):
            log.info("%s already has the write %s", table.name, label)
            return self._read_parts(table, [part]).drop(DELETED)

        version = history.next_number
        part = Part(
            table.name,
            version if first_version is None else first_version,
            version,
            kind,
            label or uuid4().hex,
        )
        staging_dir = f"{table.name}/{_UNCOMMITTED_PREFIX}{version:08d}"
        df, partition_cols = _partition_for_write(_conform_to_schema(df, table), table)
        df.write.save(
            self.work.path(staging_dir),
            table.format,
            "errorifexists",
            partition_cols,
            **table.write_options,
        )
        if not keep_empty and self._holds_no_rows(table, staging_dir, partition_cols):
            # Checking first would evaluate df twice. This call created the directory, and no reader has seen it.
            self.work.remove(staging_dir)
            log.info("no rows for %s", table.name)
            return self._united(table, []).drop(DELETED)
        if positions := ({} if kind == REPLACE else self._notes(history)) | (
            note or {}
        ):
            self.work.write_text(
                f"{staging_dir}/{_POSITIONS_FILE}", json.dumps(positions)
            )
        self.work.rename(staging_dir, part.folder)
        log.info("wrote %s", self.work.path(part.folder))
        return self._read_parts(table, [part]).drop(DELETED)

    def _holds_no_rows(
        self, table: Table, staging_dir: str, partition_cols: list[str]
    ) -> bool:
        if partition_cols:
            return not any("=" in name for name in self.work.children(staging_dir))
        return self.spark.read.load(
            escape_glob(self.work.path(staging_dir)), table.format, table.stored_ddl
        ).isEmpty()

    def _input_formats(self, table: Table) -> list[str]:
        return [fmt for fmt in FORMATS if self.data.exists(f"{table.name}.{fmt}")]

    def _scan(
        self, table: Table, file_format: str, names: Collection[str], **options: str
    ) -> DataFrame:
        paths = [escape_glob(self.data.path(name)) for name in names]
        return self.spark.read.load(
            paths, file_format, table.stored_ddl, **INPUT_OPTIONS, **options
        )

    def _scans(self, table: Table) -> dict[str, DataFrame]:
        """Return a scan of the current input files for each format."""
        return {
            fmt: self._scan(table, fmt, [f"{table.name}.{fmt}"])
            for fmt in self._input_formats(table)
        }

    def _files(self, scans: Iterable[DataFrame]) -> dict[str, int]:
        return {
            name: size
            for scan in scans
            for name, size in self.data.files_of(scan).items()
        }

    def _as_last_read(self, table: Table) -> Positions:
        """Return the input files that a rewrite supersedes, excluding any that landed after the last read."""
        scans = (
            self._last_scans[table.name]
            if table.name in self._last_scans
            else self._scans(table)
        )
        return {table.name: Position(self._files(scans.values()))} if scans else {}

    def _read_input(
        self, table: Table, since: Positions, days: DateRanges | None = None
    ) -> list[DataFrame]:
        """Read the input files that landed after the table's position, or all if it has none, per format."""
        scans = self._last_scans[table.name] = self._scans(table)
        seen_files = since[table.name].files if table.name in since else {}
        new_dfs = []
        for file_format, scan in scans.items():
            current_files = self.data.files_of(scan) if seen_files else {}
            if modified := [
                name
                for name, size in current_files.items()
                if seen_files.get(name, size) != size
            ]:
                raise ValueError(
                    f"{modified[0]} has changed since a job took it in; land new rows in new files"
                )
            if current_files.keys().isdisjoint(seen_files):
                new_dfs.append(scan)
            elif new_files := current_files.keys() - seen_files.keys():
                base_path = self.data.path(f"{table.name}.{file_format}")
                new_dfs.append(
                    self._scan(table, file_format, new_files, basePath=base_path)
                )
        return [days.keep(df, table.dated_by) for df in new_dfs] if days else new_dfs

    def _read_parts(
        self,
        table: Table,
        parts: list[Part],
        days: DateRanges | None = None,
        *extra_cols: str,
    ) -> DataFrame:
        """Read parts in one scan. The part and day partition columns are kept only if listed in ``extra_cols``."""
        paths = [escape_glob(self.work.path(part.folder)) for part in parts]
        ddl = f"{table.stored_ddl}, part string{', day date' if table.dated_by else ''}"
        df = self.spark.read.load(
            paths,
            table.format,
            ddl,
            basePath=self.work.path(table.name),
            **PART_OPTIONS,
        )
        return (days.keep(df, "day") if days else df).selectExpr(
            *table.stored_types, *extra_cols
        )

    def _united(self, table: Table, dfs: list[DataFrame]) -> DataFrame:
        if dfs:
            return reduce(DataFrame.unionByName, dfs)
        return self.spark.sql(
            f"select inline(cast(array() as array<struct<{table.stored_ddl}>>)) limit 0"
        )


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order. Raise if any is missing or has the wrong type."""
    if table.key and DELETED not in df.columns:
        df = df.withColumn(DELETED, lit(False))
    expected = table.stored_types
    actual = dict.fromkeys(expected, "missing") | dict(df.dtypes)
    if errors := [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]:
        raise ValueError(f"rows don't fit {table.name}: {'; '.join(errors)}")
    return df.selectExpr(*expected)


def _partition_for_write(df: DataFrame, table: Table) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and its partition columns. Rebalancing avoids small files and splits skewed partitions."""
    partition_cols = list(table.partition_by)
    if table.dated_by:
        df = df.withColumn("day", date_of(df, table.dated_by))
        partition_cols = ["day"]
    return (
        df.hint("rebalance", *partition_cols) if partition_cols else df
    ), partition_cols


def _get_latest_per_key(changes_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest part."""
    version = split_part("part", lit("-"), lit(2)).cast("long")
    agg_exprs = [
        max_by(name, version).alias(name)
        for name in changes_df.columns
        if name not in (*key, "part")
    ]
    return changes_df.groupBy(*key).agg(*agg_exprs)


def _apply_upserts(
    base_df: DataFrame, changes_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    return base_df.join(changes_df.select(*key), list(key), "left_anti").unionByName(
        _get_latest_per_key(changes_df, key)
    )
