"""Read and write the Parquet tables of a warehouse."""

import secrets
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from trastienda.files import qualify_path, exists, make_dirs, glob_paths
from trastienda.functions import ColumnOrName
from trastienda.functions.times import date_literal, day_of, timestamp_literal
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import (
    broadcast_if_small,
    can_broadcast_by_count,
    lookup_join,
)
from trastienda.operators.merge import (
    INSERT,
    UPDATE,
    apply_defaults,
    compute_compact_changes,
    compute_upsert_changes,
    classify_matched_rows,
)
from trastienda.operators.ordering import add_row_numbers
from trastienda.scratch import staging
from trastienda.swaps import get_table_lock, require_whole
from trastienda.tables.declaration import PeriodPartitioning, Table
from trastienda.tables.star import STAR_SCHEMA
from trastienda.warehouse.partitions import (
    PERIODS,
    PartitionColumn,
    among,
    collect_distinct_dates,
    repartition_for_write,
    can_write_without_shuffle,
    get_partition_columns,
    period_start,
)

DEFAULT_PARTITION_PERIOD = "day"
DEFAULT_HASH_BUCKETS = 8

# Hex codes and hashes make up much of each row, and Spark's default codec compresses them poorly.
CODEC = "zstd"

# Prefixes of the empty marker directories that persist a warehouse's partition layout.
_PERIOD_MARKER = "_partitioned_by_"
_HASH_MARKER = "_hash_folders_"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class Warehouse:
    """A set of tables under one location, each stored in a `NAME.parquet` directory.

    New rows are appended. Updates rewrite only the partitions that contain changed rows: Spark
    stages them and swaps them in once all tasks have succeeded, so a lost executor or a failed job
    leaves the table unchanged. A per-table lock serializes threads; separate applications must
    serialize their own access.

    Args:
        name: Optional catalog database that exposes the tables to SQL users. Its partition metadata
            is refreshed on construction, in case a run was interrupted, and after each write.
        period: Partition granularity of dated tables: `day`, or `month` for low sales volumes.
        clock: Returns the load timestamp for written rows.
        hash_folders: Number of hash buckets for large tables that have no date.

    An existing warehouse keeps its persisted `period` and `hash_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        period: str = DEFAULT_PARTITION_PERIOD,
        clock: Callable[[], datetime] = utc_now,
        hash_folders: int = DEFAULT_HASH_BUCKETS,
    ):
        if period not in PERIODS or hash_folders < 1:
            raise ValueError(
                f"Need a period of {list(PERIODS)} and one hash folder or more"
            )
        self.spark = spark
        self.location = qualify_path(spark, str(location))
        self.name = name
        self.period = self._remembered(_PERIOD_MARKER) or period
        self.hash_folders = int(self._remembered(_HASH_MARKER) or hash_folders)
        self.clock = clock
        if name and spark.catalog.databaseExists(f"`{name}`"):
            for table in STAR_SCHEMA:
                self.refresh_catalog(table)

    def lock(self, table: Table) -> threading.RLock:
        """Return the table lock that every write takes. Hold it across any read-modify-write."""
        return get_table_lock(self.path(table))

    def require_whole(self) -> None:
        """Raise if any table has an incomplete partition swap. Jobs call this before writing."""
        require_whole(self.spark, f"{self.location}/*.parquet")

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return exists(self.spark, self.path(table))

    def partitions(self, table: Table) -> list[PartitionColumn]:
        return get_partition_columns(table, self.period, self.hash_folders)

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        """Read a table, which is empty before its first write. `since` excludes earlier dates."""
        df = self._scan(table)
        if since:
            first_period = date_literal(period_start(since, self.period))
            df = df.filter(col(self.partitions(table)[0].name) >= first_period)
            df = df.filter(day_of(table.partitioning.column) >= date_literal(since))
        return df.selectExpr(*table.columns)

    def read_onward(
        self, table: Table, starts_df: DataFrame, time_col: str
    ) -> DataFrame:
        """Read a log's subpartitions for the keys in `starts_df`, from their `time_col` onward."""
        period, subpartition = self.partitions(table)
        start_dates = (
            starts_df.groupBy(subpartition.value).agg(day_of(F.min(time_col))).collect()
        )
        predicates = [
            f"{subpartition.name} = {bucket} AND {period.name} >= DATE'{period_start(day, self.period)}'"
            for bucket, day in start_dates
        ]
        return (
            self._scan(table)
            .filter(" OR ".join(predicates) or "false")
            .selectExpr(*table.columns)
        )

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read a date-partitioned table's rows for the given days, pruning other partitions."""
        pruned_df = self._read_folders(
            table, {period_start(day, self.period) for day in days}
        )
        return pruned_df.filter(among(table.partitioning.column, "date", days))

    def append(
        self,
        table: Table,
        df: DataFrame,
        order: Sequence[ColumnOrName] = (),
        derived: dict[str, Column] | None = None,
    ) -> None:
        """Append rows, filling missing columns with defaults and assigning serial ids by `order`.

        `derived` columns are computed after the shuffle, so partitioning must not depend on them.
        """
        with self.lock(table):
            if table.serial and table.serial not in df.columns:
                max_id = zeroifnull(self._highest(table, table.serial))
                df = add_row_numbers(df, table.serial, order, after=max_id)
            self._write(
                table, self._gathered(table, df).withColumns(derived or {}), "append"
            )

    def copy_in(self, table: Table, df: DataFrame) -> None:
        """Bulk load full rows from files, skipping the shuffle if they are already time-ordered."""
        df = self._completed(table, df)
        is_date_partitioned = isinstance(table.partitioning, PeriodPartitioning)
        if not (
            is_date_partitioned
            and can_write_without_shuffle(df, self._folder_columns(table))
        ):
            df = repartition_for_write(df, table)
        self._write(table, df, "append")

    def insert_new(
        self, table: Table, df: DataFrame, order: Sequence[ColumnOrName] = ()
    ) -> None:
        """Insert rows whose key is not in the table, keeping the first row per key by `order`.

        A null in a key fails the write, and nothing is stored.
        """
        unmatched_df = lookup_join(df, self.read(table), table.match_key, "anti")
        new_df = _require_non_null_key(
            first_per_key(unmatched_df, table.match_key, order or df.columns), table
        )
        if table.partitioning or not self.has(table):
            self.append(table, new_df, order)
            return
        # An empty append to an unpartitioned table would still create a file.
        with staging(self.spark) as stage:
            if not (new_df := stage(new_df)).isEmpty():
                self.append(table, new_df, order)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        update: Sequence[str] = (),
        stamp: str | None = None,
    ) -> None:
        """Insert new keys and set the `update` columns (default: all given) of existing ones.

        `df` must be staged and have unique, non-null keys. `stamp` names a column that is set to
        the load time whenever a row changes. The upsert is idempotent, even when retried after a
        partial failure.
        """
        if not self.has(table):
            self.append(table, _require_non_null_key(df, table))
            return
        with self.compare(table, df, update) as changes_df:
            audit_cols = {stamp: timestamp_literal(self.clock())} if stamp else {}
            self.apply(table, changes_df.withColumns(audit_cols))

    @contextmanager
    def compare(
        self,
        table: Table,
        df: DataFrame,
        update: Sequence[str] = (),
        brief: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield the change set for the first phase of `upsert`. It is stable within the block.

        With `brief`, unchanged rows carry only their key. That is enough for `apply`, and moves far
        less data when `update` covers a small part of each row and many rows are resent unchanged.
        """
        key = table.match_key
        update = update or [
            c for c in df.columns if c in table.columns and c not in key
        ]
        incoming_df = apply_defaults(df, table, self.clock())
        with staging(self.spark) as stage:
            candidates_df, keys_df = self._search(table, df)
            existing_df = candidates_df.join(keys_df, key, "semi")
            if brief:
                classified_df = stage(
                    classify_matched_rows(incoming_df, existing_df, key, update)
                )
                yield compute_compact_changes(
                    incoming_df, candidates_df, classified_df, update, stage
                )
            else:
                yield compute_upsert_changes(
                    incoming_df, existing_df, key, update, stage
                )

    def apply(
        self,
        table: Table,
        changes_df: DataFrame,
        derived: dict[str, Column] | None = None,
    ) -> None:
        """Insert or update full rows according to `operacion`, as the second phase of `upsert`.

        Inserts get their `derived` columns as in `append`.
        """
        operation = col("operacion")
        partition = self._swappable(table).value.alias("folder")
        counts = (
            changes_df.select(operation, partition)
            .groupBy("operacion", "folder")
            .count()
            .collect()
        )
        update_counts = {
            row.folder: row["count"] for row in counts if row.operacion == UPDATE
        }
        if update_counts:
            updated_df = self._completed(table, changes_df.filter(operation == UPDATE))
            keys_df = updated_df.select(table.match_key)
            count = sum(update_counts.values())
            existing_df = self._completed(
                table, self._read_folders(table, update_counts)
            )
            unchanged_df = existing_df.join(
                broadcast_if_small(keys_df, count), table.match_key, "anti"
            )
            if can_broadcast_by_count(keys_df, count):
                self._write(
                    table,
                    repartition_for_write(updated_df, table).unionByName(unchanged_df),
                    "overwrite",
                )
            else:
                self._write(
                    table,
                    repartition_for_write(updated_df.unionByName(unchanged_df), table),
                    "overwrite",
                )
        if any(row.operacion == INSERT for row in counts):
            insert_cols = [name for name in table.columns if name != table.serial]
            new_df = _require_non_null_key(
                changes_df.filter(operation == INSERT).selectExpr(*insert_cols), table
            )
            self.append(table, new_df, derived=derived)

    def update(self, table: Table, df: DataFrame) -> None:
        """Replace existing rows with their modified versions, which must be complete and staged."""
        self.apply(table, df.withColumn("operacion", lit(UPDATE)))

    def stored_versions(self, table: Table, df: DataFrame) -> DataFrame:
        """Return existing rows that match `df` by key, reading only the partitions that hold them.

        If the partition cannot be derived from the key, it is found by scanning only the key
        column. Keys above the stored maximum are filtered out first. As ids increase over time,
        that usually leaves few enough to broadcast, and their range prunes row groups.
        """
        candidates_df, keys_df = self._search(table, df)
        return candidates_df.join(keys_df, table.match_key, "semi")

    def replace(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table with `df`. Partitions absent from `df` are truncated last."""
        with self._emptying_unless_written(table, ["*=*"]):
            self.replace_partitions(table, df, clustered)

    def replace_partitions(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite each partition for which `df` has rows.

        `clustered` range-partitions the files by the table's sort order, at the cost of a sampling
        pass. The key is the final sort column, so even a skewed value is split across files.
        """
        self._swappable(table)
        if clustered:
            order = dict.fromkeys(
                [*self._folder_columns(table), *table.sort_by, *table.key]
            )
            repartitioned_df = self._completed(table, df).repartitionByRange(*order)
        else:
            repartitioned_df = self._gathered(table, df)
        self._write(table, repartitioned_df, "overwrite")

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that contain `affected_df` rows by applying `transform`.

        It may modify, merge or drop rows, but must not move them to another partition. If
        interrupted, each partition is either fully rewritten or unchanged.
        """
        partition = self._swappable(table)
        if partition_values := partition.values_in(affected_df):
            with self._emptying_unless_written(
                table, list(map(partition.folder, partition_values))
            ):
                self.replace_partitions(
                    table, transform(self._read_folders(table, partition_values))
                )

    def refresh_catalog(self, table: Table) -> None:
        """Refresh a table's partition and file metadata in the catalog, if it is registered."""
        catalog = self.spark.catalog
        qualified_name = f"`{self.name}`.{table.name}"
        if self.name and catalog.tableExists(qualified_name):
            if table.partitioning:
                catalog.recoverPartitions(qualified_name)
            catalog.refreshTable(qualified_name)

    def _search(self, table: Table, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a pruned scan containing the `stored_versions`, and the keys to semi-join on."""
        key, [partition, *_] = table.match_key, self.partitions(table) or [None]
        keys_df = df.select(key)
        if not self.has(table) or not partition or not partition.sources:
            return self.read(table), keys_df
        if (
            isinstance(table.partitioning, PeriodPartitioning)
            and table.partitioning.column in key
        ):
            days = collect_distinct_dates(df, table.partitioning.column)
            return self.read_days(table, days), keys_df
        leading_key = col(key[0])
        is_partitioned_by_key = set(partition.sources) <= set(key)
        if not is_partitioned_by_key:
            keys_df = keys_df.filter(leading_key <= self._highest(table, key[0]))
        count, min_key, max_key = keys_df.agg(
            F.count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        in_range = leading_key.between(lit(min_key), lit(max_key))
        lookup_keys_df = broadcast_if_small(df.select(key).filter(in_range), count)
        matched_df = (
            df
            if is_partitioned_by_key
            else self.read(table).filter(in_range).join(lookup_keys_df, key, "semi")
        )
        return (
            self._read_folders(table, partition.values_in(matched_df)).filter(in_range),
            lookup_keys_df,
        )

    def _swappable(self, table: Table) -> PartitionColumn:
        if partitions := self.partitions(table):
            return partitions[0]
        raise ValueError(
            f"{table.name} has no partitions to swap, so it only takes inserts"
        )

    def _remembered(self, marker: str) -> str | None:
        marker_paths = glob_paths(self.spark, f"{self.location}/{marker}*")
        return basename(marker_paths[0]).removeprefix(marker) if marker_paths else None

    def _highest(self, table: Table, column: str) -> Column:
        """Return a column's maximum, using the latest period's maximum to prune most row groups."""
        df, value = self.read(table), col(column)
        if isinstance(table.partitioning, PeriodPartitioning):
            period_paths = glob_paths(self.spark, f"{self.path(table)}/*=[0-9]*")
            if len(period_paths) > 1:
                latest_df = self._read_folders(
                    table, [max(period_paths).rpartition("=")[2]]
                )
                if (lower_bound := latest_df.agg(F.max(value)).first()[0]) is not None:
                    df = df.filter(value >= lower_bound)
        return df.agg(F.max(value)).scalar()

    def _folder_columns(self, table: Table) -> list[str]:
        return [partition.name for partition in self.partitions(table)]

    def _read_folders(self, table: Table, values: Collection[object]) -> DataFrame:
        partition_filter = self.partitions(table)[0].among(values)
        return self._scan(table).filter(partition_filter).selectExpr(*table.columns)

    def _scan(self, table: Table) -> DataFrame:
        """Read a table, including its partition columns."""
        with self.lock(table):
            if not self.has(table):
                return self._no_rows(table)
            require_whole(self.spark, self.path(table))
            schema = ", ".join(
                f"{name} {data_type}" for name, data_type in self._types(table).items()
            )
            return self.spark.read.schema(schema).parquet(self.path(table))

    def _no_rows(self, table: Table) -> DataFrame:
        columns = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self._types(table).items()
        ]
        return self.spark.range(0).selectExpr(*columns).limit(0)

    def _types(self, table: Table) -> dict[str, str]:
        return {
            column.name: column.type
            for column in (*table.fields, *self.partitions(table))
        }

    def _completed(self, table: Table, df: DataFrame) -> DataFrame:
        df = apply_defaults(df, table, self.clock())
        return df.withColumns(
            {partition.name: partition.value for partition in self.partitions(table)}
        )

    def _gathered(self, table: Table, df: DataFrame) -> DataFrame:
        return repartition_for_write(self._completed(table, df), table)

    @contextmanager
    def _emptying_unless_written(
        self, table: Table, partition_dirs: list[str]
    ) -> Iterator[None]:
        """Truncate any of `partition_dirs` that the block does not overwrite.

        Spark's dynamic partition overwrite only replaces partitions that receive rows.
        """
        subpartition_glob = "/*=*" if table.subpartitioning else ""
        patterns = [
            f"{self.path(table)}/{directory}{subpartition_glob}/part-*"
            for directory in partition_dirs
        ]

        def list_data_files() -> set[str]:
            return {
                file for pattern in patterns for file in glob_paths(self.spark, pattern)
            }

        with self.lock(table):
            files_before = list_data_files()
            yield
            if stale_dirs := set(map(dirname, files_before & list_data_files())):
                empty_df = self._no_rows(table).drop(*self._folder_columns(table))
                for directory in stale_dirs:
                    empty_df.write.parquet(directory, "overwrite")
                self.refresh_catalog(table)

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        partition_cols = self._folder_columns(table)
        if order := [*dict.fromkeys([*partition_cols, *table.sort_by])]:
            df = df.sortWithinPartitions(order)
        # Bloom filters slow a write by a third, so appended rows only get them when rewritten.
        bloom_filter_cols = table.bloom_filters if mode == "overwrite" else ()
        options = {
            "compression": CODEC,
            "partitionOverwriteMode": "dynamic",
            # A unique attempt id prevents committing files left behind by a killed write.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
            "parquet.bloom.filter.adaptive.enabled": True,
            **{
                f"parquet.bloom.filter.enabled#{name}": True
                for name in bloom_filter_cols
            },
        }
        for marker in (
            f"{_PERIOD_MARKER}{self.period}",
            f"{_HASH_MARKER}{self.hash_folders}",
        ):
            make_dirs(self.spark, f"{self.location}/{marker}")
        with self.lock(table):
            require_whole(self.spark, self.path(table))
            df.write.options(**options).parquet(
                self.path(table), mode, partition_cols or None
            )
            self.refresh_catalog(table)


def _require_non_null_key(df: DataFrame, table: Table) -> DataFrame:
    """Add a check that fails the job on a null key, since such a row could never be matched."""
    error_expr = f"raise_error('{table.name} takes no null in its key')"
    return df.withColumns(
        {name: expr(f"nvl({name}, {error_expr})") for name in table.match_key}
    )
