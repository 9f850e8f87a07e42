"""Append to and rewrite plain Parquet catalog tables that persist across Spark sessions."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from fixlake.functions.sql import identifier, is_in, literal
from fixlake.runtime.scratch import Scratch
from fixlake.runtime.storage import PARQUET_OPTIONS
from fixlake.sinks.homes import TableDefinition, Home

PARTITIONS_PER_WRITE = 10_000

_OPTIONS = PARQUET_OPTIONS | {"partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class Table:
    """A table identified by its qualified name. ``partition_columns`` apply only at creation.

    It is stored in ``<name>.table`` under ``location``, which defaults to its schema's warehouse
    directory. If missing from a session's catalog, it is registered from there. Concurrent writers
    are not supported, and dropping the table from the catalog deletes its data.
    """

    spark: SparkSession
    name: str
    partition_columns: tuple[str, ...] = ()
    location: str | None = None

    def beside(self, suffix: str, *partition_columns: str) -> "Table":
        """Return a companion table named ``<name>_<suffix>`` under the same location."""
        return Table(
            self.spark, f"{self.name}_{suffix}", partition_columns, self.location
        )

    def exists(self) -> bool:
        """Return whether the table exists, registering it if it is found only in storage."""
        if self.spark.catalog.tableExists(self._sql_name):
            return True
        if definition := self._home.definition():
            self._enter(definition)
        return definition is not None

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        if self.exists():
            self.spark.catalog.refreshTable(self._sql_name)
        return self.spark.table(self._sql_name)

    def prepare(self, schema: StructType) -> None:
        """Create the table and its namespace if needed, or add any missing columns."""
        if not self.exists():
            column_names = {name.lower() for name in schema.names}
            partitioning = [
                name for name in self.partition_columns if name.lower() in column_names
            ]
            definition = TableDefinition(_columns_ddl(schema), partitioning)
            self._home.rows(definition).make_folder()
            self._home.define(definition)
            self._enter(definition)
            return
        table_schema = self.spark.table(self._sql_name).schema
        existing_columns = {name.lower() for name in table_schema.names}
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_columns
        ]:
            if definition := self._home.definition():
                self._home.define(
                    replace(
                        definition, columns=_columns_ddl([*table_schema, *new_fields])
                    )
                )
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD COLUMNS ({_columns_ddl(new_fields)})"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows by column name. New columns evolve the schema without rewriting files."""
        self.prepare(df.schema)
        self._insert(self._aligned(df), overwrite=False)

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[None]:
        """Stage ``df`` in a new directory and swap it in as the table's data on context exit.

        If the write or the ``with`` block fails, the table is left unchanged.
        """
        self.prepare(df.schema)
        aligned_df = self._aligned(df)
        definition = TableDefinition(
            _columns_ddl(aligned_df.schema), self._partitioned_by
        )
        new_data_dir = self._home.rows(definition)
        try:
            writer = aligned_df.write.options(**PARQUET_OPTIONS).partitionBy(
                *self._partitioned_by
            )
            writer.parquet(str(new_data_dir))
            yield
        except BaseException:
            new_data_dir.file_system.delete(new_data_dir.path, True)
            raise
        self._home.define(definition)
        self.spark.sql(f"DROP TABLE {self._sql_name}")
        self._enter(definition)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows once the new data is written, so ``df`` may read from this table."""
        with self.replacing(df):
            pass

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions listed in ``affected_df`` by applying ``transform`` to them.

        Partitions are processed in batches, so ``affected_df`` must not read from this table. Each
        batch writes only the transformed rows in its own partitions and commits once all tasks
        succeed. Spark lets a write read its target table only with dynamic partition overwrite, so
        a partitioned table created without that mode raises an error instead of being truncated.
        """
        for partitions in self._batches(affected_df):
            updated_df = self._aligned(transform(self._within(self.read(), partitions)))
            if not self._partitioned_by:
                self.overwrite(updated_df)
                continue
            observation = Observation()
            metric = f"transform(collect_set({self._partition_values}), it -> to_json(it)) filled"
            observed_df = self._within(updated_df, partitions).observe(
                observation, expr(metric)
            )
            self._insert(observed_df, overwrite=True)
            if empty_partitions := set(partitions) - set(observation.get["filled"]):
                specs = ", ".join(map(self._partition_spec, empty_partitions))
                self.spark.sql(f"ALTER TABLE {self._sql_name} DROP IF EXISTS {specs}")

    def rewrite_holding(
        self, matched_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like :meth:`rewrite`, but stage the partition list so the input may read this table."""
        with Scratch(self.spark) as scratch:
            partitions_df = (
                matched_df.groupBy(*self._partitioned_by).count().filter("count > 0")
            )
            self.rewrite(scratch.stage(partitions_df).rows, transform)

    def delete(self, stale_df: DataFrame, condition: Column) -> None:
        """Delete rows (alias ``stored``) matching ``stale_df`` (alias ``stale``) on ``condition``.

        If ``stale_df`` has the partition columns, they determine which partitions are rewritten.
        Otherwise, finding the partitions requires a scan of the columns in the condition.
        """

        def join_stale(df: DataFrame, how: str = "anti") -> DataFrame:
            return df.alias("stored").join(stale_df.alias("stale"), condition, how)

        if set(self._partitioned_by) <= set(stale_df.columns):
            self.rewrite(stale_df, join_stale)
        else:
            self.rewrite_holding(join_stale(self.read(), "semi"), join_stale)

    def upsert(
        self, changes: DataFrame, key: Sequence[str], keep_condition: str = "TRUE"
    ) -> None:
        """Insert or replace rows by ``key``. A key must never move between partitions.

        A change that fails ``keep_condition`` is treated as a delete for its key.
        """

        def merge_changes(df: DataFrame) -> DataFrame:
            unchanged = df.join(staged_df, list(key), "anti")
            upserts = staged_df.filter(keep_condition)
            return self.well_sized(
                unchanged.unionByName(upserts, allowMissingColumns=True)
            )

        self.prepare(changes.schema)
        with Scratch(self.spark) as scratch:
            staged_df = scratch.stage(changes).rows
            self.rewrite(staged_df, merge_changes)

    def well_sized(self, df: DataFrame, *sort_by: str) -> DataFrame:
        """Rebalance rows to avoid small files and spread large partitions across write tasks.

        With ``sort_by``, range queries on those columns can skip most of each file.
        """
        rebalanced = df.hint("rebalance", *self._partitioned_by)
        return (
            rebalanced.sortWithinPartitions(*self._partitioned_by, *sort_by)
            if sort_by
            else rebalanced
        )

    def for_rows_gathered_by(self, *columns: str) -> "Table":
        """Return a handle to this table for input already partitioned by ``columns``.

        If they match the table's partition columns, :meth:`well_sized` skips the shuffle.
        """
        if (
            tuple(self._partitioned_by if self.exists() else self.partition_columns)
            != columns
        ):
            return self
        return _PrepartitionedTable(
            self.spark, self.name, self.partition_columns, self.location
        )

    @property
    def is_partitioned(self) -> bool:
        """Whether the table is partitioned or, if not yet created, is configured to be."""
        return bool(self._partitioned_by if self.exists() else self.partition_columns)

    @property
    def _name_parts(self) -> list[str]:
        return [part.strip("`") for part in self.name.split(".")]

    @property
    def _sql_name(self) -> str:
        return ".".join(map(identifier, self._name_parts))

    @cached_property
    def _home(self) -> Home:
        *namespace, name = self._name_parts
        base_dir = self.location or self._folder_of(namespace)
        return Home(self.spark, f"{base_dir}/{name.lower()}.table")

    def _folder_of(self, namespace: list[str]) -> str:
        catalog = self.spark.catalog
        schema = ".".join(map(identifier, namespace or [catalog.currentDatabase()]))
        if catalog.databaseExists(schema):
            return catalog.getDatabase(schema).locationUri
        return f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{namespace[-1].lower()}.db"

    @cached_property
    def _partitioned_by(self) -> list[str]:
        """The table's actual partition columns, as reported by the catalog."""
        self.exists()
        lines = [
            row[0]
            for row in self.spark.sql(f"DESCRIBE TABLE {self._sql_name}").collect()
        ]
        return lines[lines.index("# col_name") + 1 :] if "# col_name" in lines else []

    @property
    def _partition_values(self) -> str:
        exprs = ", ".join(
            f"nullif(string({identifier(c)}), '')" for c in self._partitioned_by
        )
        return f"CAST(array({exprs}) AS array<string>)"

    def _batches(self, affected_df: DataFrame) -> Iterator[list[str]]:
        """Yield batches of partitions as JSON value arrays. An unpartitioned table counts as one."""
        partitions_df = affected_df.select(self._partitioned_by).distinct()
        names_df = partitions_df.selectExpr(
            f"to_json({self._partition_values}) AS name"
        )
        cursor = ""
        while (
            batch := names_df.filter(col("name") > cursor)
            .orderBy("name")
            .take(PARTITIONS_PER_WRITE)
        ):
            yield [name for (name,) in batch]
            if len(batch) < PARTITIONS_PER_WRITE:
                return
            (cursor,) = batch[-1]

    def _within(self, df: DataFrame, partitions: list[str]) -> DataFrame:
        df = df.filter(is_in(f"to_json({self._partition_values})", partitions))
        # Simple single-column predicates let the catalog do most of the partition pruning.
        for column, values in zip(
            self._partitioned_by, zip(*map(json.loads, partitions))
        ):
            if None not in values:
                dtype = df.schema[column].dataType.simpleString()
                literals = ", ".join(
                    f"CAST({literal(value)} AS {dtype})" for value in set(values)
                )
                df = df.filter(f"{identifier(column)} IN ({literals})")
        return df

    def _partition_spec(self, partition: str) -> str:
        pairs = (
            f"{identifier(column)} = {'NULL' if value is None else literal(value)}"
            for column, value in zip(self._partitioned_by, json.loads(partition))
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _enter(self, definition: TableDefinition) -> None:
        """Register the table as managed, so dropping a partition also deletes its files."""
        if namespace := self._sql_name.rpartition(".")[0]:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        partitioning = ", ".join(map(identifier, definition.partition_columns))
        options = ", ".join(
            f"{literal(name)} {literal(value)}" for name, value in _OPTIONS.items()
        )
        self.spark.sql(f"""
            CREATE TABLE {self._sql_name} ({definition.columns}) USING parquet OPTIONS ({options})
            {f"PARTITIONED BY ({partitioning})" if partitioning else ""}""")
        data_dir = literal(str(self._home.rows(definition)))
        self.spark.sql(f"ALTER TABLE {self._sql_name} SET LOCATION {data_dir}")
        if partitioning:
            self.spark.sql(f"ALTER TABLE {self._sql_name} RECOVER PARTITIONS")

    def _aligned(self, df: DataFrame) -> DataFrame:
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({identifier(field.name) if field.name.lower() in input_columns else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
                for field in self.spark.table(self._sql_name).schema
            )
        )

    def _insert(self, aligned_df: DataFrame, overwrite: bool) -> None:
        # Streaming micro-batches run in their own session, which may cache stale table metadata.
        aligned_df.sparkSession.catalog.refreshTable(self._sql_name)
        aligned_df.write.insertInto(self._sql_name, overwrite)


class _PrepartitionedTable(Table):
    def well_sized(self, df: DataFrame, *sort_by: str) -> DataFrame:
        # The write needs this sort anyway; doing it now avoids sorting columns added later.
        return df.sortWithinPartitions(*self._partitioned_by, *sort_by)


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in fields
    )
