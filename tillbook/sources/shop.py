"""A shop folder: Parquet tables that change together or not at all.

Jobs never overwrite or delete data. They write new Parquet folders and then add one small JSON
commit that names the folders each table now consists of::

    shop/customers/write_id=3f9a…/part-….parquet
    shop/_commits/00000007.json

A job that stops before its commit leaves only folders that no table names, so it can simply be
run again. A commit also carries *marks*, counters in which jobs note how far they have come.
A shop has one writer at a time; readers keep the version they opened.

Two things keep the many small commits of a stream cheap. Changed rows can be written beside their
table instead of rewriting it, and a table's newest folders are merged when there are too many.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from string import Template
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tillbook.session import create_empty_df, new_scratch_path
from tillbook.sources.files import HadoopDirectory
from tillbook.sources.schemas import STORED_TABLES

logger = logging.getLogger(__name__)

MAX_FOLDERS = 16

_TARGET_FILE_BYTES = 128 * 2**20
_WRITE_ID = "write_id"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the shop after this one opened it."""


class Upsert(NamedTuple):
    """Rows that supersede those with the same ``key``, which is unique and never null.

    A row in which the optional column ``removed`` is true takes its key out of the table.
    """

    rows: DataFrame
    key: Sequence[str] = ("id",)

    def applied_to(self, table: DataFrame) -> DataFrame:
        """The table's next state."""
        untouched = table.join(self.rows, list(self.key), "left_anti").select(
            table.columns
        )
        return untouched.union(_drop_tombstones(self.rows).to(table.schema))


@dataclass(frozen=True)
class Change:
    """What one commit does. Tables that it names for the first time are created.

    ``partition_by`` names, per table, a column whose values each get a folder of their own.
    ``views`` maps ``database.view`` to SQL that names tables as ``$table``. From then on every
    commit points those catalog views at the tables' current files.
    """

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    update: Mapping[str, Upsert] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    partition_by: Mapping[str, str] = field(default_factory=dict)
    views: Mapping[str, str] = field(default_factory=dict)

    def __or__(self, other: Change) -> Change:
        """Two changes to different tables as one."""
        return Change(
            **{part: {**own, **vars(other)[part]} for part, own in vars(self).items()}
        )


class Shop:
    """The tables in a shop folder as of its latest commit.

    Threads may share one instance. Whoever derives a change from the tables holds ``turn`` from
    reading them until the commit.
    """

    def __init__(self, spark: SparkSession, shop_dir: str):
        self.spark = spark
        self.turn = threading.RLock()
        self._folder = HadoopDirectory(spark, shop_dir)
        self.path = self._folder.path
        self.version = self._latest_version()
        self._state = (
            json.loads(self._folder.read_text(_commit_path(self.version)))
            if self.version
            else _initial_state()
        )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, shop_dir: str | None = None
    ) -> Shop:
        """Open a shop. A new one starts with the stored tables in ``data_dir``, read in place."""
        shop = cls(spark, shop_dir or new_scratch_path(spark, "shop"))
        if not shop.version:
            source = HadoopDirectory(spark, data_dir).path
            shop._state["tables"] = {
                name: _new_table_entry(schema) | {"source": f"{source}/{name}.parquet"}
                for name, schema in STORED_TABLES.items()
            }
        return shop

    @property
    def generation(self) -> int:
        """How many times the shop has been started over."""
        return self._state["generation"]

    def table_names(self) -> list[str]:
        """The names of all tables, in alphabetical order."""
        return sorted(self._state["tables"])

    def has(self, name: str) -> bool:
        """Whether the table exists."""
        return name in self._state["tables"]

    def mark(self, name: str) -> int:
        """The value last committed for a mark; 0 if there is none."""
        return self._state["marks"].get(name, 0)

    def paths(self, name: str) -> list[str]:
        """The Parquet paths of a table, for tools that read it directly; see :meth:`updates`."""
        entry = self._state["tables"][name]
        written = self._absolute(entry["folders"])
        return [entry["source"], *written] if "source" in entry else written

    def updates(self, name: str) -> list[str]:
        """The paths of changed rows that lie beside a table until it is compacted."""
        return self._absolute(self._state["tables"][name].get("updates", []))

    def table(self, name: str) -> DataFrame:
        """Read a table. The result is not affected by later commits."""
        entry = self._state["tables"][name]
        rows = self._read(name, self.paths(name))
        if self.updates(name):
            return Upsert(
                self._latest(name, self.updates(name)), entry["key"]
            ).applied_to(rows)
        return rows

    def table_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table that may not have been written yet."""
        return (
            self.table(name) if self.has(name) else create_empty_df(self.spark, schema)
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables."""
        return [self.table(name) for name in names]

    def commit(self, change: Change, rewrite: bool = True) -> None:
        """Write the change's tables side by side, then make them all visible in one step.

        An update rewrites its table, or with ``rewrite=False`` is stored beside it.
        """
        if any(vars(change).values()):
            with self.turn:
                self._commit(change, self._state, rewrite)

    def start_over(self, change: Change) -> None:
        """Commit a change that supersedes every table and mark the shop had."""
        with self.turn:
            self._commit(change, _initial_state(self.generation + 1))

    def compact(self, name: str) -> None:
        """Rewrite a table as plain Parquet in few files, with its updates applied."""
        with self.turn:
            column = self._state["tables"][name]["partition_by"]
            rows = self.table(name).hint("rebalance", *filter(None, [column]))
            self.commit(Change(replace={name: rows}, partition_by={name: column}))

    def unused_folders(self) -> list[str]:
        """Folders of superseded versions and stopped jobs, to delete once no job is running."""
        names = self.table_names()
        in_use = {
            path for name in names for path in self.paths(name) + self.updates(name)
        }
        found = self._folder.find(f"*/{_WRITE_ID}=*") + self._folder.find(
            f"*/*=*/{_WRITE_ID}=*"
        )
        return sorted({f"{self.path}/{folder}" for folder in found} - in_use)

    def refresh_views(self, changed: Collection[str] | None = None) -> None:
        """Point the shop's catalog views, or those on the changed tables, at the current files."""
        for view, text in self._state.get("views", {}).items():
            used = Template(text).get_identifiers()
            if changed is None or any(name in changed for name in used):
                query = Template(text).substitute(
                    {name: self._as_sql(name) for name in used}
                )
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]}"
                )
                self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _commit(self, change: Change, base: dict, rewrite: bool = True) -> None:
        replace, beside = dict(change.replace), {}
        for name, update in change.update.items():
            if name not in base["tables"]:
                replace[name] = _drop_tombstones(update.rows)
            elif rewrite:
                replace[name] = update.applied_to(self.table(name))
            else:
                beside[name] = update
        kept = {
            name: entry for name, entry in base["tables"].items() if name not in replace
        }

        def write(name: str, rows: DataFrame | Upsert) -> dict:
            if name in beside:
                return self._add_update(name, rows, kept[name])
            entry = kept.get(name) or _new_table_entry(
                rows.schema, change.partition_by.get(name)
            )
            return self._append(name, rows, entry)

        with ThreadPoolExecutor() as pool:
            writes = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write), name, rows
                )
                for name, rows in {**change.append, **replace, **beside}.items()
            }
        state = {
            "generation": base["generation"],
            "marks": {**base["marks"], **change.marks},
            "views": {**self._state.get("views", {}), **change.views},
            "tables": kept | {name: write.result() for name, write in writes.items()},
        }
        try:
            self._folder.create_text(_commit_path(self.version + 1), json.dumps(state))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed; run the job again"
            ) from error
        self.version, self._state = self.version + 1, state
        logger.info(
            "version %d of %s changes %s", self.version, self.path, sorted(writes)
        )
        self.refresh_views(None if change.views else writes)

    def _append(self, name: str, rows: DataFrame, entry: dict) -> dict:
        """Write rows into new folders of a table and return its entry with those added."""
        folders = entry["folders"]
        column = entry["partition_by"]
        written = self._write(
            name, rows.to(StructType.fromJson(entry["schema"])), column
        )
        if written and not column:
            folders = self._with_room(name, folders, self._read)
        return {**entry, "folders": folders + written}

    def _add_update(self, name: str, update: Upsert, entry: dict) -> dict:
        """Write changed rows beside a table, unless those there have grown to rival its size."""
        schema = StructType.fromJson(entry["schema"])
        folders = entry.get("updates", [])
        crowded = len(folders) >= MAX_FOLDERS
        if crowded and 4 * self._size(self.updates(name)) >= self._size(
            self.paths(name)
        ):
            return self._append(
                name, update.applied_to(self.table(name)), _new_table_entry(schema)
            )
        versions = _ensure_tombstone_column(update.rows).withColumn(
            "version", lit(self.version)
        )
        if written := self._write(name, versions.to(_versioned_schema(schema))):
            folders = self._with_room(name, folders, self._latest)
        return {**entry, "key": list(update.key), "updates": folders + written}

    def _with_room(
        self, name: str, folders: list[str], read: Callable[[str, list[str]], DataFrame]
    ) -> list[str]:
        """Make room for one more folder by merging the newest, back to a much larger one.

        Large old folders are thus left alone until the newer ones have caught up with them.
        """
        if len(folders) < MAX_FOLDERS:
            return folders
        sizes = [self._size([path]) for path in self._absolute(folders)]
        first = len(folders) - 2
        while first > 0 and sizes[first - 1] <= 2 * sum(sizes[first:]):
            first -= 1
        merged = read(name, self._absolute(folders[first:]))
        files = sum(sizes[first:]) // _TARGET_FILE_BYTES + 1
        return folders[:first] + self._write(name, merged.coalesce(files))

    def _write(
        self, name: str, rows: DataFrame, column: str | None = None
    ) -> list[str]:
        """Write rows into new folders of a table and name those; no rows make no folder."""
        write_id = uuid.uuid4().hex
        writer = rows.withColumn(_WRITE_ID, lit(write_id)).write.mode("append")
        writer.partitionBy(*filter(None, [column, _WRITE_ID])).parquet(
            f"{self.path}/{name}"
        )
        parent = f"{name}/{column}=*" if column else name
        return self._folder.find(f"{parent}/{_WRITE_ID}={write_id}")

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        entry = self._state["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if entry["partition_by"]:
            reader = reader.option("basePath", f"{self.path}/{name}")
        return reader.parquet(*paths).select(*schema.names)

    def _latest(self, name: str, paths: list[str]) -> DataFrame:
        """The newest version of each key in some of a table's updates."""
        entry = self._state["tables"][name]
        schema = _versioned_schema(StructType.fromJson(entry["schema"]))
        versions = self.spark.read.schema(schema).parquet(*paths)
        if len(paths) == 1:
            return versions
        newest = max_by(struct(*schema.names), "version").alias("newest")
        return versions.groupBy(entry["key"]).agg(newest).select("newest.*")

    def _as_sql(self, name: str) -> str:
        """What :meth:`table` reads, as a subquery that a catalog view can hold."""
        entry = self._state["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        columns = ", ".join(schema.names)
        rows = _build_parquet_subquery(schema, self.paths(name))
        if not self.updates(name):
            return rows
        key = ", ".join(entry["key"])
        versions = _build_parquet_subquery(
            _versioned_schema(schema), self.updates(name)
        )
        newest = f"SELECT max_by(struct({columns}, removed), version) AS newest FROM {versions}"
        return f"""(
            SELECT {columns} FROM {rows} LEFT ANTI JOIN {versions} USING ({key})
            UNION ALL
            SELECT {columns} FROM (SELECT newest.* FROM ({newest} GROUP BY {key})) WHERE NOT removed
        )"""

    def _absolute(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]

    def _size(self, paths: list[str]) -> int:
        return sum(HadoopDirectory(self.spark, path).size() for path in paths)

    def _latest_version(self) -> int:
        """Commits are numbered without gaps, so a few probes find the last one of any number."""
        version, step = 0, 1
        while step:
            if self._folder.has(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _initial_state(generation: int = 0) -> dict:
    return {"generation": generation, "marks": {}, "tables": {}}


def _new_table_entry(schema: StructType, partition_by: str | None = None) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "partition_by": partition_by,
        "folders": [],
    }


def _versioned_schema(schema: StructType) -> StructType:
    return StructType([*schema]).add("removed", "boolean").add("version", "long")


def _ensure_tombstone_column(rows: DataFrame) -> DataFrame:
    return rows if "removed" in rows.columns else rows.withColumn("removed", lit(False))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return _ensure_tombstone_column(rows).where(~col("removed")).drop("removed")


def _build_parquet_subquery(schema: StructType, paths: list[str]) -> str:
    """A subquery over Parquet paths. Its first branch has no rows and only declares the types."""
    typed = ", ".join(
        f"CAST(NULL AS {x.dataType.simpleString()}) AS {x.name}" for x in schema
    )
    reads = (
        f"{', '.join(schema.names)} FROM parquet.`{x.replace('`', '``')}`"
        for x in paths
    )
    branches = " UNION ALL SELECT ".join([f"{typed} WHERE false", *reads])
    return f"(SELECT {branches})"
