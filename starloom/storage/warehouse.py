"""Parquet tables with atomic commits.

Plain Parquet has no transactions, so a load stages its rows in a new directory, validates them, and
only then commits a small manifest that lists the directories of every table. Readers see the snapshot
defined by one manifest. Progress markers, called marks, are stored in the same manifest, so data and
load progress are always committed together. Only one process may write at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.model import Table
from starloom.operators.constraints import ConstraintError, enforce_constraints
from starloom.operators.dedupe import new_rows
from starloom.operators.keys import fill_surrogate_keys
from starloom.session import run_concurrently
from starloom.storage.buckets import read_bucketed, write_bucketed
from starloom.storage.checkpoints import observe_metrics
from starloom.storage.files import Folder

_MANIFEST_DIR = "_manifests"

# A table's manifest entry. If `current` is set, that directory holds the current rows, and only
# expired versions are read from `folders`. `top_keys` holds each write's highest surrogate key.
_EMPTY_TABLE_ENTRY = {
    "folders": [],
    "current": None,
    "indexes": {},
    "top_keys": {},
    "rows": 0,
}

# Maps each derived column to the expression that computes it from the other columns.
ColumnExpressions = Mapping[str, Column] | None


@dataclass(frozen=True)
class WriteResult:
    """Result of a write: the staged rows read back, their count and the number assigned new keys."""

    rows: DataFrame
    count: int
    added: int


class Snapshot:
    """Read access to the tables and marks of one manifest."""

    def __init__(self, spark: SparkSession, folder: Folder, tables: dict, marks: dict):
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._marks = marks

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def holds_rows(self, table: Table) -> bool:
        entry = self._entry(table)
        return bool(entry["folders"] or entry["current"])

    def mark(self, name: str, default=None):
        return self._marks.get(name, default)

    def marks_on(self, table: Table) -> dict[str, dict]:
        """Return the marks associated with `table`, keyed by name."""
        marks = dict(self._marks).items()
        return {
            name: mark
            for name, mark in marks
            if isinstance(mark, dict) and mark.get("table") == table.name
        }

    def read(
        self, table: Table | str, months: Container[int] | None = None
    ) -> DataFrame:
        """Read `table`. A table with a declared schema reads as empty until it is written.

        Passing `months` (yyyyMM) prunes the partitions of other months. This is not a row filter,
        since attached data is not partitioned by month.
        """
        table = Table(table) if isinstance(table, str) else table
        entry = self._entry(table)
        if not entry["columns"]:
            raise KeyError(f"No table {table.name} in {self.folder.path}")
        df = self._scan(entry["columns"], _prune_partitions(entry["folders"], months))
        if not entry["current"]:
            return df
        current_df = self._scan(entry["columns"], [entry["current"]])
        return (
            current_df.union(df.where("NOT is_current"))
            if entry["folders"]
            else current_df
        )

    def read_written(self, table: Table) -> DataFrame:
        """Read the rows appended to `table` in this warehouse, excluding attached data."""
        entry = self._entry(table)
        managed_dirs = [
            name for name in entry["folders"] if name.startswith(f"{table.name}/")
        ]
        return self._scan(entry["columns"], managed_dirs)

    def read_after(self, table: Table, watermark: int) -> DataFrame:
        """Read the rows appended since the table's `last_key` was `watermark`, skipping older directories."""
        entry = self._entry(table)
        newer_dirs = [
            name
            for name in entry["folders"]
            if entry["top_keys"].get(_version_dir(name), watermark + 1) > watermark
        ]
        return self._scan(entry["columns"], newer_dirs).where(
            col(table.surrogate_key) > watermark
        )

    def months(self, table: Table) -> list[int]:
        """Return the month partitions of `table`, as yyyyMM."""
        return sorted(
            set(map(_partition_month, self._entry(table)["folders"])) - {None}
        )

    def row_count(self, table: Table) -> int:
        return self._measured_entry(table)["rows"]

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key assigned in `table`, or 0 if there is none."""
        return self._measured_entry(table)["last_key"]

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def _entry(self, table: Table) -> dict:
        return (
            {"columns": dict(table.columns), "last_key": 0}
            | _EMPTY_TABLE_ENTRY
            | self._tables.get(table.name, {})
        )

    def _measured_entry(self, table: Table) -> dict:
        """Return the table's entry with statistics. Writes maintain them; for attached data they are computed lazily."""
        entry = self._entry(table)
        if entry["rows"] is None:
            max_key_expr = f"coalesce(max({table.surrogate_key or 0}), 0)"
            row_count, last_key = (
                self.read(table).selectExpr("count(*)", max_key_expr).first()
            )
            max_keys = dict.fromkeys(entry["folders"], last_key)
            self._tables[table.name].update(
                last_key=last_key, rows=row_count, top_keys=max_keys
            )
        return self._entry(table)

    def _scan(self, columns: Mapping[str, str], dirs: list[str]) -> DataFrame:
        if not dirs:
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in columns.items()
            ]
            return self.spark.sql(
                f"SELECT {', '.join(null_exprs)} FROM VALUES (0) WHERE false"
            )
        return self.spark.read.schema(_to_ddl(columns)).parquet(
            *map(self.folder.resolve, dirs)
        )


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads within the transaction see its uncommitted writes."""

    def __init__(self, base: Snapshot):
        self.started_from = base._tables
        super().__init__(
            base.spark, base.folder, dict(self.started_from), dict(base._marks)
        )
        self.new_tables: dict[str, dict] = {}
        self.new_marks: dict[str, object] = {}
        self.staged: list[str] = []

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Reuse this transaction, so that a nested load commits with the caller's other writes."""
        yield self

    def set_mark(self, name: str, value) -> None:
        """Set a progress marker. A dict with a `table` key is cleared when that table is truncated."""
        self._marks[name] = self.new_marks[name] = value

    def create(self, table: Table) -> None:
        """Create an empty `table` if it does not exist."""
        if not self.has(table):
            self._update(table)

    def attach(self, table: Table, path: str) -> None:
        """Initialize `table` from existing Parquet data, which is never copied or modified."""
        if self.holds_rows(table):
            raise ValueError(f"{table.name} already holds rows")
        self._update(table, folders=[Folder(self.spark, path).path], rows=None)

    def truncate(self, table: Table) -> None:
        """Remove all rows from `table` and clear its marks, keeping its schema."""
        self._update(table, **_EMPTY_TABLE_ENTRY)
        for name in self.marks_on(table):
            self.set_mark(name, {})

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite `table` with `rows`, enforcing its constraints."""
        return self._write(table, rows, _EMPTY_TABLE_ENTRY, rivals=None)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        known_new: bool = False,
        derived: ColumnExpressions = None,
    ) -> WriteResult:
        """Append `rows` to `table`, enforcing its constraints.

        Pass `known_new` if `rows` is already deduplicated against the existing keys, to avoid scanning
        them again. The `derived` columns are computed last so that they are never shuffled.
        """
        if self._entry(table)["current"]:
            raise ValueError(
                f"{table.name} keeps its current rows apart; add to it with `revise`"
            )
        check_existing_keys = (
            self.holds_rows(table) and table.identity and not known_new
        )
        existing_keys_df = (
            self.stored_keys(table, table.identity) if check_existing_keys else None
        )
        return self._write(
            table, rows, self._measured_entry(table), existing_keys_df, derived
        )

    def append_unseen(
        self,
        table: Table,
        rows: DataFrame,
        key_cols: Sequence[str],
        known_new: bool = False,
    ) -> WriteResult:
        """Append only the `rows` whose key is not already in `table`, making replays idempotent.

        The key need not be unique, and the comparison is null-safe. See `append` for `known_new`.
        """
        if self.holds_rows(table):
            nullable = not set(key_cols) <= set(table.not_null)
            rows = new_rows(
                rows, self.stored_keys(table, key_cols), key_cols, nulls_match=nullable
            )
        return self.append(table, rows, known_new or tuple(key_cols) == table.identity)

    def stored_keys(self, table: Table, key_cols: Sequence[str]) -> DataFrame:
        """Return the `key_cols` values in `table`, with `date_key` if it is partitioned by month.

        For an indexed table the result is bucketed, so a join shuffles only the other side. The first
        call for attached data or for a different key builds that index, and appends maintain it.
        """
        columns = _index_columns(table, key_cols)
        index_name = ",".join(key_cols)
        if not (table.indexed and self.holds_rows(table)):
            return self.read(table).select(*columns)
        indexes = self._entry(table)["indexes"]
        if index_name not in indexes:
            indexes = indexes | {
                index_name: self._index(table, self.read(table), key_cols, [])
            }
            self._update(table, indexes=indexes)
        return self._scan_bucketed(table, indexes[index_name], columns, key_cols)

    def revise(
        self,
        table: Table,
        key_col: str,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> WriteResult:
        """Upsert into `table`, replacing current rows that match `batch_df` on `key_col` with `merge_fn`'s output.

        `merge_fn` runs once on the matched rows, and only its output is shuffled and validated. Rows
        that it expires are appended to the history, which is never rewritten. Current rows are bucketed
        by `key_col` and copied bucket by bucket. The result holds the full table and the merged row count.
        """
        if not self.holds_rows(table):
            return self.replace(table, merge_fn(self.read(table)))
        entry = self._entry(table)
        current_filter = "is_current" if "is_current" in table.columns else "true"
        previous_dirs = [entry["current"]] if entry["current"] else []
        existing_df = (
            self._scan_bucketed(table, previous_dirs, table.columns, [key_col])
            if previous_dirs
            else self.read(table)
        )
        matched_df = existing_df.where(current_filter).join(
            batch_df.select(key_col).distinct(), key_col, "left_semi"
        )
        merged_df = merge_fn(matched_df.select(*table.columns))
        staged_dirs, metrics = self._stage_keyed(
            table, merged_df, closed=f"count_if(NOT {current_filter})"
        )
        if not staged_dirs:
            return WriteResult(self.read(table), 0, 0)

        staged_df = self._scan(table.columns, staged_dirs)
        num_buckets = self._buckets(previous_dirs)
        unchanged_df = existing_df.where(current_filter).join(
            staged_df.where(current_filter), key_col, "left_anti"
        )
        if previous_dirs:
            current_df = unchanged_df.unionByName(
                staged_df.where(current_filter).repartition(num_buckets, key_col)
            )
        else:
            current_df = unchanged_df.unionByName(
                staged_df.where(current_filter)
            ).repartition(num_buckets, key_col)
        _, current_dir, history_dirs = run_concurrently(
            self.spark,
            lambda: enforce_constraints(staged_df, table),
            lambda: self._stage_bucketed(table, current_df, [key_col], num_buckets),
            lambda: (
                self._stage(table, staged_df.where(f"NOT {current_filter}"))[0]
                if metrics["closed"]
                else []
            ),
        )
        row_count = (
            self.row_count(table) + metrics["added"] if table.surrogate_key else None
        )
        retained_dirs = entry["folders"] if "is_current" in table.columns else []
        self._update(
            table,
            folders=retained_dirs + history_dirs,
            current=current_dir,
            rows=row_count,
            last_key=metrics["top"],
        )
        return WriteResult(self.read(table), metrics["total"], metrics["added"])

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        months: Container[int] | None = None,
        removed_count: int = 0,
    ) -> None:
        """Overwrite the data in `read(table, months)` with `rows`, which may change only non-key values.

        The output is range-partitioned by the table's sort order. Keys are unchanged, so they are not
        revalidated or reindexed. A row count difference that does not match `removed_count` raises
        `ConstraintError`. If rows were removed, the next load rebuilds the index.
        """
        entry = self._measured_entry(table)
        sort_cols = (*table.sort_by, *table.identity)
        repartitioned_df = (
            rows.repartitionByRange(*sort_cols) if sort_cols else rows.hint("rebalance")
        )
        staged_dirs, metrics = self._stage(table, repartitioned_df, arranged=True)
        previous_count = (
            entry["rows"] if months is None else self.read(table, months).count()
        )
        if count_diff := metrics["total"] + removed_count - previous_count:
            raise ConstraintError(table, {"rows lost or gained": abs(count_diff)})
        replaced_dirs = set(_prune_partitions(entry["folders"], months))
        retained_index = None if removed_count else ",".join(table.indexed)
        self._update(
            table,
            folders=[name for name in entry["folders"] if name not in replaced_dirs]
            + staged_dirs,
            current=None,
            indexes={
                name: dirs
                for name, dirs in entry["indexes"].items()
                if name == retained_index
            },
            rows=entry["rows"] - removed_count,
            top_keys=entry["top_keys"]
            | dict.fromkeys(map(_version_dir, staged_dirs), entry["last_key"]),
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        base_entry: dict,
        rivals: DataFrame | None,
        derived: ColumnExpressions = None,
    ) -> WriteResult:
        columns = dict(table.columns) or _merge_schema(
            table, dict(rows.dtypes), base_entry
        )
        staged_dirs, metrics = self._stage_keyed(table, rows, derived)
        staged_df, indexes = self._scan(columns, staged_dirs), base_entry["indexes"]
        if staged_dirs:
            if table.indexed and not base_entry["folders"]:
                indexes = {",".join(table.indexed): []}
            index_tasks = [
                partial(self._index, table, staged_df, name.split(","), dirs)
                for name, dirs in indexes.items()
            ]
            _, *index_dirs = run_concurrently(
                self.spark,
                lambda: enforce_constraints(staged_df, table, rivals),
                *index_tasks,
            )
            indexes = dict(zip(indexes, index_dirs))
        if (
            staged_dirs
            or not self.has(table)
            or (self.holds_rows(table) and not base_entry["folders"])
        ):
            self._update(
                table,
                columns=columns,
                folders=base_entry["folders"] + staged_dirs,
                current=None,
                indexes=indexes,
                top_keys=base_entry["top_keys"]
                | dict.fromkeys(map(_version_dir, staged_dirs), metrics["top"]),
                rows=base_entry["rows"] + metrics["total"],
                last_key=metrics["top"],
            )
        return WriteResult(staged_df, metrics["total"], metrics["added"])

    def _stage_keyed(
        self,
        table: Table,
        rows: DataFrame,
        derived: ColumnExpressions = None,
        **aggregates: str,
    ) -> tuple[list[str], dict]:
        """Assign missing surrogate keys, then call `_stage`. Metrics include `added` and the highest key, `top`."""
        key_col = table.surrogate_key
        if not key_col:
            return self._stage(
                table,
                rows,
                derived,
                added="count(*)",
                top="coalesce(max(0), 0)",
                **aggregates,
            )
        last_key = self.last_key(table)
        aggregates |= {
            "added": f"count_if({key_col} > {last_key})",
            "top": f"greatest(max({key_col}), {last_key})",
        }
        return self._stage(
            table,
            fill_surrogate_keys(rows, key_col, table.identity, last_key),
            derived,
            **aggregates,
        )

    def _stage(
        self,
        table: Table,
        rows: DataFrame,
        derived: ColumnExpressions = None,
        arranged: bool = False,
        **aggregates: str,
    ) -> tuple[list[str], dict]:
        """Write `rows` to a new directory and return the non-empty output directories and the write metrics."""
        if table.columns:
            casts = [
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in table.columns.items()
            ]
            rows = rows.selectExpr(*casts)
        partition_cols = ["month"] if table.by_month else []
        if table.by_month:
            rows = rows.withColumn("month", expr("coalesce(date_key DIV 100, 0)"))
            rows = rows if arranged else rows.hint("rebalance", "month")
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
        if derived:
            rows = rows.withColumns(dict(derived))
        name = self._reserve(f"{table.name}/")
        rows, observation = observe_metrics(rows, total="count(*)", **aggregates)
        rows.write.parquet(self.folder.resolve(name), partitionBy=partition_cols)
        metrics = observation.get
        if table.by_month:
            return [
                f"{name}/{subdir}"
                for subdir in self.folder.names(name)
                if subdir.startswith("month=")
            ], metrics
        return [name] if metrics["total"] else [], metrics

    def _index(
        self,
        table: Table,
        rows: DataFrame,
        key_cols: Sequence[str],
        existing_dirs: list[str],
    ) -> list[str]:
        """Stage the keys of `rows` in a new index directory and return `existing_dirs` plus that directory."""
        num_buckets = self._buckets(existing_dirs)
        keys_df = rows.select(*_index_columns(table, key_cols))
        # Deduplicate non-unique keys first, so that a hot key cannot skew its bucket.
        keys_df = keys_df if tuple(key_cols) == table.indexed else keys_df.distinct()
        return [
            *existing_dirs,
            self._stage_bucketed(
                table,
                keys_df.repartition(num_buckets, *key_cols),
                key_cols,
                num_buckets,
            ),
        ]

    def _buckets(self, dirs: list[str]) -> int:
        """Return the bucket count encoded in the directory names, defaulting to the shuffle partition count."""
        return int(
            dirs[0].split("-")[-2]
            if dirs
            else self.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _stage_bucketed(
        self, table: Table, rows: DataFrame, key_cols: Sequence[str], num_buckets: int
    ) -> str:
        name = self._reserve(f"{table.name}/buckets-{num_buckets}-")
        write_bucketed(rows, self.folder.resolve(name), key_cols, num_buckets)
        return name

    def _scan_bucketed(
        self,
        table: Table,
        dirs: list[str],
        columns: Sequence[str],
        key_cols: Sequence[str],
    ) -> DataFrame:
        schema = _to_ddl({name: table.columns[name] for name in columns})
        dir_names = [name.removeprefix(f"{table.name}/") for name in dirs]
        return read_bucketed(
            self.spark,
            self.folder.resolve(table.name),
            dir_names,
            schema,
            key_cols,
            self._buckets(dirs),
        )

    def _reserve(self, prefix: str) -> str:
        name = self.folder.reserve(prefix)
        self.staged.append(name)
        return name

    def _update(self, table: Table, **fields) -> None:
        self._tables[table.name] = self.new_tables[table.name] = (
            self._entry(table) | fields
        )


class Warehouse(Snapshot):
    """The tables under `path`, as of the latest manifest."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        manifest_files = [
            name for name in folder.names(_MANIFEST_DIR) if name.endswith(".json")
        ]
        manifest = {"revision": 0, "tables": {}, "marks": {}}
        if manifest_files:
            manifest = json.loads(
                folder.read_text(f"{_MANIFEST_DIR}/{manifest_files[-1]}")
            )
        super().__init__(spark, folder, manifest["tables"], manifest["marks"])
        self.revision = manifest["revision"]
        self._publishing = threading.Lock()

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        txn = Transaction(self)
        try:
            yield txn
        except Exception:
            self._discard(txn.staged)
            raise
        referenced_dirs = {
            name
            for entry in txn.new_tables.values()
            for name in _referenced_dirs(entry)
        }
        self._discard([name for name in txn.staged if name not in referenced_dirs])
        if txn.new_tables or txn.new_marks:
            self.publish(txn)

    def publish(self, txn: Transaction) -> None:
        """Commit `txn` by writing the next manifest. Raise an error if it conflicts with a concurrent commit."""
        with self._publishing:
            for name in txn.new_tables:
                if self._tables.get(name) != txn.started_from.get(name):
                    raise RuntimeError(
                        f"{name} was changed by another load in the meantime"
                    )
            revision = self.revision + 1
            tables = self._tables | txn.new_tables
            marks = self._marks | txn.new_marks
            manifest = json.dumps(
                {"revision": revision, "tables": tables, "marks": marks}
            )
            self.folder.publish_text(f"{_MANIFEST_DIR}/{revision:010d}.json", manifest)
            self.revision, self._tables, self._marks = revision, tables, marks

    def unused_folders(self) -> list[str]:
        """Return directories that no table references, for cleanup under the operator's retention policy."""
        unused_dirs = []
        for table in self._tables:
            entry = self._entry(Table(table))
            partitioned_dirs = {
                _version_dir(name)
                for name in entry["folders"]
                if _partition_month(name) is not None
            }
            existing_paths = {
                f"{root}/{name}"
                for root in (table, *partitioned_dirs)
                for name in self.folder.names(root)
            }
            unused_dirs += [
                name
                for name in existing_paths
                - _referenced_dirs(entry)
                - set(entry["folders"])
                if "/_" not in name
            ]
        return sorted(map(self.folder.resolve, unused_dirs))

    def _discard(self, staged_dirs: list[str]) -> None:
        for name in staged_dirs:
            self.folder.discard(name)


# The target of a load: a warehouse, or an open transaction that the load takes part in.
WriteTarget = Warehouse | Transaction


def _version_dir(folder: str) -> str:
    """Return the root directory of a write: the parent of a month partition, otherwise `folder` itself."""
    return folder if _partition_month(folder) is None else folder.rpartition("/")[0]


def _partition_month(folder: str) -> int | None:
    _, separator, month = folder.rpartition("/month=")
    return int(month) if separator and ":/" not in folder else None


def _prune_partitions(dirs: list[str], months: Container[int] | None) -> list[str]:
    return [
        name
        for name in dirs
        if months is None
        or _partition_month(name) is None
        or _partition_month(name) in months
    ]


def _referenced_dirs(entry: dict) -> set[str]:
    index_dirs = (name for dirs in entry["indexes"].values() for name in dirs)
    return {*map(_version_dir, entry["folders"]), entry["current"], *index_dirs}


def _index_columns(table: Table, key_cols: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*key_cols, "date_key"] if table.by_month else key_cols))


def _merge_schema(
    table: Table, columns: dict[str, str], base_entry: dict
) -> dict[str, str]:
    """Merge the existing and incoming columns of a table with no declared schema, rejecting type changes."""
    existing_columns = base_entry["columns"] if base_entry["folders"] else {}
    for name in existing_columns.keys() & columns.keys():
        if existing_columns[name] != columns[name]:
            raise ValueError(
                f"{table.name}.{name} is {existing_columns[name]}, not {columns[name]}"
            )
    return existing_columns | columns


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
