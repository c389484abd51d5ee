"""Read and write database tables over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendpulse.sources.schemas import align_to_table_schema

_IDENTIFIER_RE = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
_MAX_STAGING_ATTEMPTS = 3
# Some databases report unbounded text columns as wider than this, the largest VARCHAR length they accept.
_MAX_TEXT_LENGTH = 10 << 20

# Timezone-naive database timestamps must not be shifted by the session time zone.
_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}


def read_database(
    spark: SparkSession, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table, a view or an aliased subquery, `(SELECT ...) name`, using Spark's JDBC options.

    Set `partitionColumn` and `numPartitions` to read in parallel. The partition bounds are queried from
    the database unless provided.
    """
    options = {**_DEFAULT_OPTIONS, **options}
    if "partitionColumn" in options and "lowerBound" not in options:
        partition_col = options.pop("partitionColumn")
        bounds_query = f"(SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}) extremes"
        lower_bound, upper_bound = read_database(spark, bounds_query, options).first()
        if lower_bound is not None:
            options.update(
                partitionColumn=partition_col,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
            )
    return spark.read.format("jdbc").options(**options, dbtable=table).load()


class DatabaseTable:
    """An existing database table, modified in a single transaction per call.

    Spark commits each task separately, so task retries can write duplicates. Rows are therefore written in parallel
    to a staging table, which is reloaded on a row count mismatch, and only then copied to the target table.
    """

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        if not _IDENTIFIER_RE.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table name")
        self._spark = spark
        self._name = name
        self._options = {**_DEFAULT_OPTIONS, **options}

    def columns(self) -> list[str]:
        """Return the names of the columns that writers supply."""
        return self.read().columns

    def read(self) -> DataFrame:
        """Read the table lazily. The DataFrame reflects its contents at evaluation time."""
        return read_database(self._spark, self._name, self._options)

    def clear(self) -> None:
        """Delete all rows without dropping the table."""
        self._execute(f"DELETE FROM {self._name}")

    def append(self, df: DataFrame) -> None:
        """Append `df` atomically. Missing columns take the table's defaults."""
        self.upsert(df, keys=())

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, replacing all existing rows with matching `keys`. `df` must be unique on `keys`."""
        df = align_to_table_schema(df, self.read().schema, self._name).select(
            *df.columns
        )
        quote = self._dialect().quoteIdentifier
        columns = ", ".join(map(quote, df.columns))
        with self._staged(df, keys) as staging:
            key_condition = " AND ".join(
                f"staged.{quote(key)} = {self._name}.{quote(key)}" for key in keys
            )
            delete_sql = f"DELETE FROM {self._name} WHERE EXISTS (SELECT 1 FROM {staging} staged WHERE {key_condition})"
            insert_sql = (
                f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {staging}"
            )
            self._execute(*([delete_sql, insert_sql] if keys else [insert_sql]))

    @contextmanager
    def _staged(self, df: DataFrame, keys: Sequence[str]) -> Iterator[str]:
        """Load `df` into a new staging table, verify the row count, yield the table name and drop it on exit."""
        staging = f"{self._name}_{uuid.uuid4().hex[:12]}"
        # Spark maps strings to a large object (CLOB) type by default, which some databases cannot compare.
        varchar_keys = [
            f"`{name}` VARCHAR({self._width(name)})"
            for name in keys
            if (name, "string") in df.dtypes
        ]
        type_options = (
            {"createTableColumnTypes": ", ".join(varchar_keys)} if varchar_keys else {}
        )
        options = {**type_options, **self._options, "dbtable": staging}
        count_query = f"(SELECT COUNT(*) AS staged FROM {staging}) tally"
        expected_count = df.count()
        df.limit(0).write.save(format="jdbc", **options)
        try:
            for _ in range(_MAX_STAGING_ATTEMPTS):
                df.write.save(format="jdbc", mode="append", **options)
                if (
                    read_database(self._spark, count_query, self._options).first()[0]
                    == expected_count
                ):
                    break
                self._execute(f"DELETE FROM {staging}")
            else:
                raise RuntimeError(
                    f"rows for {self._name} kept arriving twice; the table is unchanged"
                )
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _dialect(self):
        return self._spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _connect(self) -> closing:
        """Open a JDBC connection using Spark's connection factory."""
        jvm = self._spark.sparkContext._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": self._name}
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        return closing(self._dialect().createConnectionFactory(jdbc_options).apply(-1))

    def _width(self, column: str) -> int:
        """Return a text column's maximum length in characters, capped at `_MAX_TEXT_LENGTH`."""
        schema_query = f"SELECT {self._dialect().quoteIdentifier(column)} FROM {self._name} WHERE 1 = 0"
        with self._connect() as connection, closing(
            connection.createStatement().executeQuery(schema_query)
        ) as result:
            return min(
                result.getMetaData().getPrecision(1) or _MAX_TEXT_LENGTH,
                _MAX_TEXT_LENGTH,
            )

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
