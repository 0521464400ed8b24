"""Snapshot tables on plain Parquet folders.

Parquet has no ``MERGE`` and overwriting a path that the same plan reads destroys
it, so every write goes to a new folder beside the old ones and is published by
appending one entry to the table's ``_log`` folder afterwards. Readers only see
folders that a log entry names, so a failed or half-finished write is invisible
and the previous snapshot stays readable. Entries are either ``replace`` (a new
full snapshot), ``append`` (more rows on top of the latest snapshot) or ``rebuild``
(a new start: what earlier entries recorded no longer counts).

Tables that belong together are written in a ``Commit``: its entries are
published as one file in the location's ``_commits`` folder, so readers see all of
the new tables or none of them, whenever a run stops.

One writer per location is assumed, so a process keeps the log entries it has read
or written in memory instead of listing the log folders again; ``reload`` forgets them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("meta", T.StringType()),
    T.StructField("schema", T.StringType()),
])


_COMMIT_SCHEMA = T.StructType([T.StructField("table", T.StringType()), *_LOG_SCHEMA.fields])

# Log entries already read or written by this process, by log folder, each with its table's name.
_LOG_CACHE: dict[str, list] = {}
# Table folders written by this process: the only ones it may remove.
_WRITTEN: set[str] = set()


@dataclass
class LogEntry:
    version: int
    path: str
    mode: str
    meta: dict
    schema: str   # the written schema as JSON; an empty snapshot has no file to infer it from


class TableStore:
    """A folder of snapshot tables: ``<location>/<table>/v=<version>-<id>/`` plus ``_log``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _entries(self, folder: str, schema: T.StructType, name: str | None = None) -> list[tuple[str, LogEntry]]:
        """The (table, entry) pairs of a log folder (one small metadata read)."""
        if folder not in _LOG_CACHE:
            try:
                rows = self.spark.read.schema(schema).json(folder).collect()
            except Exception as exc:  # nothing has been published there
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            _LOG_CACHE[folder] = [(name or r["table"], LogEntry(r.version, r.path, r.mode, json.loads(r.meta or "{}"), r.schema))
                                  for r in rows]
        return _LOG_CACHE[folder]

    def log(self, name: str) -> list[LogEntry]:
        """Published entries of a table since it was last built anew, oldest first."""
        entries = self._history(name)
        return entries[max((i for i, e in enumerate(entries) if e.mode == "rebuild"), default=0):]

    def _history(self, name: str) -> list[LogEntry]:
        own = self._entries(f"{self._table_dir(name)}/_log", _LOG_SCHEMA, name)
        shared = self._entries(f"{self.location}/_commits", _COMMIT_SCHEMA)
        return sorted((e for table, e in [*own, *shared] if table == name), key=lambda e: e.version)

    def reload(self) -> None:
        """Forgets what was read of this location's logs, to see what another process has published since."""
        for folder in [f for f in _LOG_CACHE if f.startswith(f"{self.location}/")]:
            del _LOG_CACHE[folder]

    def begin(self, anew: bool = False) -> Commit:
        """A view of this location whose writes are published together; with ``anew`` it starts without tables."""
        return Commit(self, anew)

    def exists(self, name: str) -> bool:
        return bool(self.log(name))

    def _live_entries(self, name: str) -> list[LogEntry]:
        entries = self.log(name)
        live: list[LogEntry] = []
        for e in entries:
            if e.mode != "append":
                live = [e]
            else:
                live.append(e)
        return live

    def read(self, name: str) -> DataFrame:
        live = self._live_entries(name)
        if not live:
            raise FileNotFoundError(f"table {name!r} has no published snapshot in {self.location}")
        return self._read_entries(live)

    def _read_entries(self, live: list[LogEntry]) -> DataFrame:
        """The rows of some entries, which lie side by side as partitions of the table's folder."""
        schema = T.StructType.fromJson(json.loads(live[-1].schema))
        folder = live[0].path.rsplit("/", 1)[0]
        rows = self.spark.read.schema(schema).option("basePath", folder).parquet(*[e.path for e in live])
        return rows.select(*schema.fieldNames())

    def meta(self, name: str) -> dict:
        """Metadata published with the table's current snapshot (for example its range boundaries)."""
        live = self._live_entries(name)
        return live[0].meta if live else {}

    def write(self, name: str, df: DataFrame, mode: str = "replace", partition_by: list[str] | None = None,
              meta: dict | None = None, prepare=None) -> str:
        """Write ``df`` to a new folder, then publish it. Returns the folder.

        ``prepare`` may reorder or repartition the rows before writing (for
        example range partitioning and sorting for pruning-friendly files).
        """
        if mode not in ("replace", "append"):
            raise ValueError(mode)
        entries = self._history(name)
        version = entries[-1].version + 1 if entries else 1
        path = f"{self._table_dir(name)}/v={version:06d}-{uuid.uuid4().hex[:8]}"
        out = prepare(df) if prepare else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        _WRITTEN.add(path)
        # Partition columns come last when read back; record the schema in that order.
        cols = [f for f in out.schema.fields if f.name not in (partition_by or [])] + \
            [f for f in out.schema.fields if f.name in (partition_by or [])]
        schema = T.StructType(cols).json()
        self._publish(name, LogEntry(version, path, mode, meta or {}, schema))
        return path

    def rows_written(self, path: str, schema: T.StructType) -> int:
        """The rows of a folder that ``write`` returned, counted from its files' footers."""
        return self.spark.read.schema(schema).parquet(path).count()

    def _publish(self, name: str, entry: LogEntry) -> None:
        self._append_log(f"{self._table_dir(name)}/_log", _LOG_SCHEMA, [(name, entry)])

    def _append_log(self, folder: str, schema: T.StructType, entries: list[tuple[str, LogEntry]]) -> None:
        """Adds the entries as one file: they appear together."""
        before = self._entries(folder, schema, entries[0][0] if schema is _LOG_SCHEMA else None)
        rows = [(name, e.version, e.path, e.mode, json.dumps(e.meta, sort_keys=True), e.schema) for name, e in entries]
        frame = self.spark.createDataFrame(rows, _COMMIT_SCHEMA).select(*schema.fieldNames())
        frame.coalesce(1).write.mode("append").json(folder)
        _LOG_CACHE[folder] = before + entries

    def remove_replaced(self, name: str) -> list[str]:
        """Removes the copies of a table that a newer one has replaced, as far as this process wrote them.

        Returns the folders of replaced copies that earlier processes wrote; they are left for
        the location's owner to remove.
        """
        live = {e.path for e in self._live_entries(name)}
        left = []
        for path in [e.path for e in self._history(name) if e.path not in live]:
            if path in _WRITTEN:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                _WRITTEN.discard(path)
            elif self._holds_files(path):
                left.append(path)
        return left

    def _holds_files(self, path: str) -> bool:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)


class Commit(TableStore):
    """Writes to several tables of a location, visible only here until ``publish`` shows all of them at once."""

    def __init__(self, store: TableStore, anew: bool = False):
        super().__init__(store.spark, store.location)
        self.published = store
        self.anew = anew
        self.staged: list[tuple[str, LogEntry]] = []

    def log(self, name: str) -> list[LogEntry]:
        return [e for table, e in self.staged if table == name] if self.anew else super().log(name)

    def _history(self, name: str) -> list[LogEntry]:
        return [*self.published._history(name), *(e for table, e in self.staged if table == name)]

    def _publish(self, name: str, entry: LogEntry) -> None:
        if self.anew and not self.log(name):
            entry.mode = "rebuild"
        self.staged.append((name, entry))

    def changed(self, name: str) -> DataFrame | None:
        """The rows of a table that this commit has written; None if it has written none of the table."""
        mine = {e.path for table, e in self.staged if table == name}
        live = [e for e in self._live_entries(name) if e.path in mine]
        return self._read_entries(live) if live else None

    def publish(self) -> None:
        if self.staged:
            self._append_log(f"{self.location}/_commits", _COMMIT_SCHEMA, self.staged)
        self.staged = []
