"""Parallel JDBC reads and bulk writes for relational databases."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Spark config key for the default JDBC URL, used when a job is not given a database.
URL_SETTING = "spark.dealhouse.jdbcUrl"

_MAX_ATTEMPTS = 3
_MAX_KEY_LENGTH = 255


@dataclass(frozen=True)
class Database:
    """A JDBC database client.

    ``options``, such as credentials, are passed unchanged to Spark's JDBC source. ``connections``
    limits the number of concurrent connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Create a client from ``URL_SETTING``, falling back to in-memory Derby in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:memory:dealhouse_{uuid4().hex};create=true")

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, leaving the old table intact until all rows are staged."""
        spark = df.sparkSession
        staging = self._stage(table, df)
        self._writer(table, df.limit(0)).mode("ignore").save()
        unqualified_name = table.rpartition(".")[2]
        with self._transaction(spark) as execute:
            execute(f"DROP TABLE {table}")
            if self.url.startswith("jdbc:derby:"):
                execute(f"RENAME TABLE {staging} TO {unqualified_name}")
            else:
                execute(f"ALTER TABLE {staging} RENAME TO {unqualified_name}")

    def upsert(
        self,
        table: str,
        batch_df: DataFrame,
        key: str,
        on_delete: Callable[[int], None] | None = None,
    ) -> None:
        """Stage a batch, then upsert it by key with a delete and an insert in one transaction.

        ``key`` is a string column that is matched exactly; null keys never match. ``on_delete`` is
        called with the deleted row count before the insert and can raise to roll back the upsert.
        """
        if not batch_df.filter(F.octet_length(key) > _MAX_KEY_LENGTH).isEmpty():
            raise ValueError(f"{key} has values of more than {_MAX_KEY_LENGTH} bytes")
        staging = self._stage(table, batch_df)
        columns = ", ".join(f'"{name}"' for name in batch_df.columns)

        def build_key_expr(relation: str) -> str:
            # Some databases cannot index long text, and some ignore trailing spaces in comparisons.
            return f"""CAST({relation}."{key}" AS VARCHAR({_MAX_KEY_LENGTH})) || '.'"""

        with self._transaction(batch_df.sparkSession) as execute:
            execute(
                f"ALTER TABLE {staging} ADD COLUMN staged_key VARCHAR({_MAX_KEY_LENGTH + 1})"
            )
            execute(f"UPDATE {staging} SET staged_key = {build_key_expr(staging)}")
            execute(
                f"CREATE INDEX {staging.rpartition('.')[2]}_key ON {staging} (staged_key)"
            )
            match_subquery = (
                f"SELECT 1 FROM {staging} WHERE staged_key = {build_key_expr(table)}"
            )
            deleted_count = execute(
                f"DELETE FROM {table} WHERE EXISTS ({match_subquery})"
            )
            if on_delete:
                on_delete(deleted_count)
            execute(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
            execute(f"DROP TABLE {staging}")

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        count_query = f"(SELECT count(*) AS row_count FROM {table}) counted"
        return (
            spark.read.format("jdbc")
            .options(**self._options(count_query))
            .load()
            .first()[0]
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, partitioned by the total length of each row's string columns, if any.

        String length is used because there is no dense numeric column to partition on.
        """
        unpartitioned_df = (
            spark.read.format("jdbc").options(**self._options(table)).load()
        )
        string_cols = [
            name for name, data_type in unpartitioned_df.dtypes if data_type == "string"
        ]
        if not string_cols:
            return unpartitioned_df
        length = " + ".join(f'COALESCE(LENGTH("{name}"), 0)' for name in string_cols)
        predicates = [
            f"MOD({length}, {self.connections}) = {n}" for n in range(self.connections)
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.options)
        )

    def _stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a staging table, replacing any left by a failed load; return its name.

        Each connection writes one partition in one transaction. A task lost just after committing
        is retried and duplicates its partition, so the row count is verified and the write is
        retried on a mismatch.
        """
        staging, expected = f"{table}_staging", df.count()
        for _ in range(_MAX_ATTEMPTS):
            self._writer(staging, df.repartition(self.connections)).mode(
                "overwrite"
            ).save()
            if self.count(df.sparkSession, staging) == expected:
                return staging
        raise RuntimeError(
            f"{staging} does not hold the {expected} rows that were written to it"
        )

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").option("batchsize", self.batch_rows)
        return writer.options(**self._options(table))

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL. Commit on success and roll back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement().executeUpdate
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _options(self, table: str) -> dict[str, str | int]:
        return dict(
            self.options, url=self.url, dbtable=table, numPartitions=self.connections
        )
