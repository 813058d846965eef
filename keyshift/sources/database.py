"""Databases of keyed tables on Spark's catalog.

A :class:`Database` is a catalog namespace. The name of each table is a view of its current version,
a catalog table of Parquet files that never changes. :meth:`Database.write_version` and
:meth:`Database.write_parts` write the next version, and :meth:`Database.repoint` then switches the
view to it in one step. So readers see either the old table or the complete new one, and a job may
read the table it writes.

A table that would take more than ``part_bytes`` is divided by a hash of its key. Its next version
shares the files of all parts that did not change (see :mod:`keyshift.sources.parts`).

A table with a declared history records its own changes. They are stored beside the new version and
join the history when the view is switched, as a partition of their own that is named by the time
of the switch. The view keeps that time too, so a stop between the two steps is made good later.
"""

from __future__ import annotations

import re
import time
import zlib
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.session import EXACT_ARITHMETIC, STORED, sql_conf, unique_name
from keyshift.sources.history import HistorySpec, latest_changes, snapshot
from keyshift.sources.parts import PART, Parts, part_of
from keyshift.sources.statements import read_only_plan, sequence, tables_read
from keyshift.spec import TableSpec

PART_BYTES = 1 << 30
MOST_PARTS = 10_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
COMMITTED = "_committed"  # microseconds since 1970


def _ident(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", text)


def _micros(at: datetime) -> int:
    return (at - EPOCH) // timedelta(microseconds=1)


def _time(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def _quoted(names: Iterable[str]) -> str:
    return ", ".join(f"`{n.replace('`', '``')}`" for n in names)


class ChangedMeanwhile(RuntimeError):
    """Another job switched the table to a new version after this one had read it."""


def applied_batches(location: str) -> dict[str, int]:
    """Last micro-batch of each stream that the table version at ``location`` holds."""
    return {name: int(n) for name, n in re.findall(r"~(\w+)-(\d+)", location.rsplit("/", 1)[-1])}


class Database:
    """A named set of tables, with new table versions written below ``warehouse``.

    ``name`` is a label (for example a project/instance/database triple). The catalog namespace
    follows from name and warehouse, so a database opened again with both has its tables as the
    last job left them, for as long as the catalog lasts (a Hive metastore outlives the session).
    Attaching files under the name of a table that is there already changes nothing.
    """

    def __init__(self, spark: SparkSession, name: str, warehouse: str,
                 part_bytes: int = PART_BYTES):
        self.spark = spark
        self.part_bytes = part_bytes
        self.label = name
        self.warehouse = warehouse.rstrip("/")
        self.namespace = f"{_ident(name)}_{zlib.crc32(self.warehouse.encode()):08x}".lower()
        self.specs: dict[str, TableSpec] = {}
        self.histories: dict[str, HistorySpec] = {}
        # tables known by path but not yet registered in the catalog (registered on first use)
        self.pending: dict[str, str] = {}
        # new versions whose changes are stored but not yet part of the history
        self.changes: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.warehouse}'")

    def __repr__(self) -> str:
        return f"Database({self.label!r}, namespace={self.namespace!r})"

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    # --- tables -------------------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return table in self.pending or self.spark.catalog.tableExists(
            f"{self.namespace}.{table}")

    def tables(self) -> list[str]:
        names = {t.name for t in self.spark.catalog.listTables(self.namespace)
                 if t.tableType == "VIEW"}
        return sorted(names | set(self.pending))

    def _ensure(self, table: str) -> None:
        path = self.pending.pop(table, None)
        if path is not None:
            self.attach(table, path)

    def read(self, table: str) -> DataFrame:
        self._ensure(table)
        return self.spark.table(self.qualified(table))

    def attach(self, table: str, path: str, *, lazy: bool = False) -> None:
        """Register existing Parquet data at ``path`` as ``table`` (read-only use of the files).

        With ``lazy``, the table is registered when it is first read or named in a query.
        """
        if lazy:
            self.pending[table] = path
            return
        if not self.spark.catalog.tableExists(f"{self.namespace}.{table}"):
            self._show(table, path)

    def _files(self, table: str, path: str) -> str:
        """The catalog table with the files at ``path``, a version of ``table``."""
        return f"{table}__{_ident(path.rsplit('/', 1)[-1])}".lower()

    def _show(self, table: str, path: str, **facts: str) -> None:
        """Make ``table`` a view of the version at ``path``, in one step."""
        files = self._files(table, path)
        if not self.spark.catalog.tableExists(f"{self.namespace}.{files}"):
            schema = self.spark.read.parquet(path).schema
            if table in self.specs:
                schema = self.specs[table].marked(schema)
            self.spark.catalog.createTable(
                f"{self.namespace}.{files}", path=path, source="parquet", schema=schema)
        names = [c for c in self.spark.table(self.qualified(files)).columns if c != PART]
        self._view(table, f"SELECT {_quoted(names)} FROM {self.qualified(files)}",
                   location=path, **facts)

    def _view(self, table: str, query: str, **facts: str) -> None:
        listed = ", ".join(f"'keyshift.{k}'='{v}'" for k, v in facts.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} "
                       f"TBLPROPERTIES ({listed}) AS {query}")

    def _facts(self, table: str) -> dict[str, str]:
        """What the view of ``table`` keeps about its version."""
        self._ensure(table)
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r.key.removeprefix("keyshift."): r.value for r in rows
                if r.key.startswith("keyshift.")}

    def attach_directory(self, directory: str, tables: list[str]) -> Database:
        """Attach ``<directory>/<table>.parquet`` for each named table (lazily)."""
        for t in tables:
            self.attach(t, f"{directory.rstrip('/')}/{t}.parquet", lazy=True)
        return self

    def declare(self, spec: TableSpec, *, create: bool = False) -> None:
        """Record a table's declaration; with ``create``, also create it empty if absent."""
        self.specs[spec.name] = spec
        if create and not self.exists(spec.name):
            empty = self.spark.createDataFrame([], spec.schema)
            self.repoint(spec.name, self.write_version(spec.name, empty))

    def spec(self, table: str) -> TableSpec | None:
        return self.specs.get(table)

    def add_history(self, table: str, history: HistorySpec) -> None:
        """Declare that ``history.table`` holds the change history of ``table``."""
        self.histories[table] = history

    def location(self, table: str) -> str:
        """The folder of the table's current version, which also identifies the version."""
        return self._facts(table)["location"]

    def last_batch(self, table: str, stream: str) -> int:
        """The last micro-batch of ``stream`` that ``table`` holds, -1 if none."""
        if not self.exists(table):
            return -1
        return applied_batches(self.location(table)).get(stream, -1)

    def write_version(self, table: str, df: DataFrame,
                      batch: tuple[str, int] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of ``table``; returns its folder.

        ``batch``, a stream's name and micro-batch number, becomes part of the folder's name, so the
        switch to the new version also records that the batch is done.
        """
        path = self._new_folder(table, batch)
        df.write.mode("errorifexists").parquet(path, **STORED)
        return path

    def _new_folder(self, table: str, batch: tuple[str, int] | None, parts: int = 0) -> str:
        done = applied_batches(self.location(table)) if self.exists(table) else {}
        if batch:
            done[batch[0]] = batch[1]
        marks = "".join(f"~{name}-{n}" for name, n in done.items())
        return f"{self.warehouse}/{table}/{unique_name(f'parts{parts}' if parts else 'v')}{marks}"

    # --- divided tables -----------------------------------------------------------------------
    def parts(self, table: str) -> Parts | None:
        """The parts of a divided table, None if ``table`` is not divided."""
        path, spec = self.location(table), self.spec(table)
        count = re.match(r"parts(\d+)-", path.rsplit("/", 1)[-1])
        if spec is None or count is None:
            return None
        return Parts(self.spark.table(self.qualified(self._files(table, path))), spec,
                     int(count[1]))

    def version(self, table: str, path: str, touched: set[int] | None = None) -> DataFrame:
        """The rows of a version that was written but need not be visible yet.

        With ``touched``, only those in these parts of a divided table.
        """
        files = f"{self.namespace}.{self._files(table, path)}"
        if not self.spark.catalog.tableExists(files):
            return self.spark.read.parquet(path)
        rows = self.spark.table(files)
        return (rows if touched is None else rows.where(F.col(PART).isin(touched))).drop(PART)

    def parts_wanted(self, table: str, more_bytes: int = 0) -> int:
        """How many parts the files of ``table`` and ``more_bytes`` should have."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location(table))
        there = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(path)
        return min(MOST_PARTS, 1 + (there.getLength() + more_bytes) // self.part_bytes)

    def write_parts(self, table: str, df: DataFrame, count: int, touched: set[int] | None = None,
                    batch: tuple[str, int] | None = None) -> str:
        """Write the next, not yet visible version of ``table``, divided into ``count`` parts.

        ``df`` has the rows of the ``touched`` parts; all other parts keep their files. Without
        ``touched`` it has the whole table.
        """
        spec, path = self.specs[table], self._new_folder(table, batch, count)
        files = self.qualified(self._files(table, path))
        marked = {f.name: f.metadata for f in spec.marked(df.schema).fields}
        (df.select(*[F.col(f"`{c}`").alias(c, metadata=marked[c]) for c in df.columns],
                   part_of(spec, count).alias(PART))
         .hint("rebalance", PART).write.partitionBy(PART).options(path=path, **STORED)
         .saveAsTable(files))
        if touched is not None:
            self._keep_parts(files, self._files(table, self.location(table)), touched)
        self.spark.sql(f"ANALYZE TABLE {files} COMPUTE STATISTICS NOSCAN")
        return path

    def _keep_parts(self, files: str, before: str, touched: set[int]) -> None:
        """Let ``files`` have the folders of all parts of ``before`` that were not touched."""
        jvm = self.spark._jvm
        name = jvm.org.apache.spark.sql.catalyst.TableIdentifier(
            before, jvm.scala.Option.apply(self.namespace))
        catalog = self.spark._jsparkSession.sessionState().catalog()
        kept = [(int(p.spec().apply(PART)), p.location().toString())
                for p in sequence(catalog.listPartitions(name, jvm.scala.Option.apply(None)))]
        places = " ".join(f"PARTITION ({PART}={part}) LOCATION '{folder}'"
                          for part, folder in kept if part not in touched)
        if places:
            self.spark.sql(f"ALTER TABLE {files} ADD {places}")

    def divide(self, table: str, count: int) -> None:
        """Write ``table`` once anew, divided into ``count`` parts."""
        before = self.location(table)
        path = self.write_parts(table, self.read(table), count)
        self.repoint(table, path, replaces=before)

    def repoint(self, table: str, path: str, replaces: str | None = None) -> None:
        """Make ``table`` read the version at ``path`` (creating the table if needed).

        With ``replaces``, the version that the caller read, raises :class:`ChangedMeanwhile` if
        the table no longer is that version. Catalogs offer no atomic compare-and-switch, so two
        switches within the same few milliseconds can still pass.
        """
        self.pending.pop(table, None)
        facts = self._facts(table) if self.exists(table) else {}
        if replaces is not None and facts.get("location") != replaces:
            raise ChangedMeanwhile(f"{table} changed while a job was working on it; run it again")
        kept = {k: facts[k] for k in ("committed",) if k in facts}
        if path in self.changes:
            now = time.time_ns() // 1000
            kept = {"committed": str(max(now, int(facts.get("committed", 0)) + 1)),
                    "changes": self.changes.pop(path)}
        self._show(table, path, **kept)
        if "changes" in kept:
            self.settle(table)

    def publish(self, table: str, df: DataFrame,
                batch: tuple[str, int] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``table``, switch to it and return the table."""
        self.repoint(table, self.write_version(table, df, batch))
        return self.read(table)

    # --- histories ----------------------------------------------------------------------------
    def start_history(self, table: str, name: str) -> HistorySpec:
        """Let the history of ``table`` begin now, with its present rows. They are not copied."""
        spec, now = self.specs[table], time.time_ns() // 1000
        image = [c for c in spec.column_names if c not in spec.key]
        path = self.location(table)
        self._record(table, name, (
            f"SELECT {_quoted(spec.key)}, timestamp_micros({now}) AS commit_ts, 0L AS change_seq, "
            f"false AS deleted, {_quoted(image)} FROM {self.qualified(self._files(table, path))}"),
            path)
        history = HistorySpec(name, spec.key, tuple(image), starts=_time(now))
        self.add_history(table, history)
        return history

    def _record(self, table: str, name: str, base: str, path: str) -> None:
        """Make the history ``name`` a view of the query ``base`` and of what jobs add from now on."""
        h = self.histories.get(table) or HistorySpec(name, (), ())
        own = f"{name}__{unique_name('own')}".replace("-", "_").lower()
        columns = {f.name: f.dataType.simpleString() for f in self.spark.sql(base).schema.fields}
        stored = {c: kind for c, kind in columns.items() if c not in (h.commit_ts, h.seq)}
        self.spark.sql(
            f"CREATE TABLE {self.qualified(own)} "
            f"({', '.join(f'`{c}` {kind}' for c, kind in stored.items())}, {COMMITTED} BIGINT) "
            f"USING parquet PARTITIONED BY ({COMMITTED}) LOCATION '{self.warehouse}/{name}/{own}'")
        named = {h.commit_ts: f"timestamp_micros({COMMITTED})", h.seq: COMMITTED}
        added = ", ".join(f"CAST({named.get(c, f'`{c}`')} AS {kind}) AS `{c}`"
                          for c, kind in columns.items())
        self._view(name, f"{base} UNION ALL SELECT {added} FROM {self.qualified(own)}",
                   location=path, own=own, since=self._facts(table).get("committed", "0"))

    def write_changes(self, table: str, path: str, changes: DataFrame) -> None:
        """Store the changes that lead to the version of ``table`` at ``path``.

        ``changes`` has the key, tombstone and image columns of the table's history. They join the
        history when the table is switched to that version.
        """
        history = self.histories[table].table
        if "own" not in self._facts(history):
            place = self.location(history)
            files = self.qualified(self._files(history, place))
            self._record(table, history, f"SELECT * FROM {files}", place)
        self.changes[path] = f"{self.warehouse}/{history}/{path.rsplit('/', 1)[-1]}"
        changes.write.mode("errorifexists").parquet(self.changes[path], **STORED)

    def committed_at(self, table: str) -> datetime | None:
        """When the last job with changes for the history of ``table`` took effect."""
        committed = self._facts(table).get("committed")
        return committed and _time(int(committed))

    def settle(self, table: str) -> None:
        """Add the changes of the current version to the history, where a stop has kept them out."""
        facts = self._facts(table)
        if "changes" not in facts:
            return
        history = self._facts(self.histories[table].table)
        if int(facts["committed"]) > int(history.get("since", facts["committed"])):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(history['own'])} ADD IF NOT EXISTS "
                f"PARTITION ({COMMITTED}={facts['committed']}) LOCATION '{facts['changes']}'")

    def save_state(self, table: str, at: datetime) -> None:
        """Store the state of ``table`` at a past time, for faster reads of later ones."""
        h = self.histories[table]
        self.publish(f"{h.table}_at_{_micros(at)}",
                     latest_changes(self.changes_until(table, at), h, at))

    def changes_until(self, table: str, as_of: datetime) -> DataFrame:
        """Changes that decide the state of ``table`` at ``as_of``.

        That is the last saved state before it and what was committed, or logged, after that.
        """
        self.settle(table)
        h = self.histories[table]
        changes, prefix = self.read(h.table), f"{h.table}_at_".lower()
        saved = [int(t[len(prefix):]) for t in self.tables() if t.lower().startswith(prefix)]
        saved = [at for at in saved if at <= _micros(as_of)]
        if not saved:
            return changes
        since = F.lit(_time(max(saved)))
        later = F.col(h.commit_ts) > since
        if h.logged_at is not None:
            later |= F.col(h.logged_at) > since
        state = self.read(f"{prefix}{max(saved)}")
        return state.unionByName(changes.where(later).select(*state.columns))

    def _history_of(self, name: tuple[str, ...], as_of: datetime) -> str:
        """The table that ``name`` stands for; an error if it can't be read at ``as_of``."""
        table = next((t for t in self.histories if (t.lower(),) == name), None)
        if table is None:
            raise ValueError(f"{'.'.join(name)} keeps no history; it cannot be read as of {as_of}")
        h = self.histories[table]
        if h.starts is None:
            first = self.read(h.table).agg(F.unix_micros(F.min(h.commit_ts))).first()[0]
            h = self.histories[table] = replace(h, starts=_time(first or 0))
        if as_of < h.starts:
            raise ValueError(f"the history of {table} starts after {as_of}")
        return table

    # --- queries ------------------------------------------------------------------------------
    @contextmanager
    def scope(self, states: dict[str, DataFrame]):
        """Resolve unqualified table names in this database, those of ``states`` as given there."""
        catalog = self.spark.catalog
        previous = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.namespace)
        try:
            for table, state in states.items():
                state.createOrReplaceTempView(table)
            yield
        finally:
            for table in states:
                catalog.dropTempView(table)
            catalog.setCurrentDatabase(previous)

    def sql(self, query: str, as_of: datetime | None = None) -> DataFrame:
        """Run a query (never a statement that writes) with this database's tables by name.

        With ``as_of``, every table in the query, also in its subqueries, is read at that one time.
        It is an error to name a table without history, to name one with its database, or to ask
        for a time before its history starts.
        """
        named = tables_read(read_only_plan(self.spark, query))
        words = {name[-1] for name in named}
        for table in [t for t in self.pending if t.lower() in words]:
            self._ensure(table)
        states = {}
        for name in sorted(named) if as_of is not None else []:
            table = self._history_of(name, as_of)
            states[table] = snapshot(self.changes_until(table, as_of), self.histories[table], as_of)
        with self.scope(states), sql_conf(self.spark, EXACT_ARITHMETIC):
            return self.spark.sql(query)
