"""Read and write relational database tables over JDBC.

Executors write to a staging table in parallel, which is then published in a single transaction. Readers of the
target table therefore never see a partial write.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from gridtally.scratch import materialize, create_scratch_folder
from gridtally.session import is_local
from gridtally.sources import folders
from gridtally.sources.tables import create_empty_df

URL_SETTING = "spark.gridtally.jdbc.url"
TABLE_NAME = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)
MAX_STAGING_ATTEMPTS = 3
# An embedded database shares CPU cores with the tasks writing to it.
EMBEDDED_CONNECTIONS = 4


@dataclass(frozen=True)
class Database:
    """A JDBC database, with its URL, connection properties and maximum concurrent connections per job."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self):
        """The Spark JDBC dialect for this database."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def reader(self) -> DataFrameReader:
        """Return a JDBC reader for this database."""
        # Disable predicate pushdown because databases may ignore case or trailing spaces in string comparisons.
        return self.spark.read.format("jdbc").options(
            **self.properties, url=self.url, pushDownPredicate=False
        )

    def query_row(self, query: str) -> tuple:
        """Run ``query`` and return its first row."""
        return tuple(self.reader().option("query", query).load().first())

    def write(self, df: DataFrame, table: str) -> None:
        """Drop ``table`` if it exists, create it and insert the rows of ``df``."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="overwrite", properties=dict(self.properties))

    def has_table(self, table: str) -> bool:
        """Return whether ``table`` exists."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            try:
                statement.execute(self.dialect.getTableExistsQuery(table))
            except Py4JJavaError as error:
                if not self.dialect.isObjectNotFoundException(error.java_exception):
                    raise
                return False
        return True

    def rename_statement(self, table: str, new_name: str) -> str:
        """Return the SQL statement that renames a table within its schema."""
        template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        return template.format(table, new_name.rpartition(".")[2])

    def transact(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> closing:
        settings = {**self.properties, "url": self.url, "dbtable": "unused"}
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        return closing(self.dialect.createConnectionFactory(options).apply(-1))


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.gridtally.jdbc.url``, or a new embedded Derby database if unset.

    An embedded database is only visible to this process, so it requires a local session.
    It is shut down when the context exits.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    derby_dir = folders.qualify_path(
        spark, create_scratch_folder(spark, "database")
    ).removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_dir}/derby.log"
    )
    try:
        yield Database(
            spark,
            f"jdbc:derby:{derby_dir}/prices;create=true",
            connections=EMBEDDED_CONNECTIONS,
        )
    finally:
        # Derby reports a successful shutdown as an error.
        with suppress(Py4JJavaError):
            Database(spark, f"jdbc:derby:{derby_dir}/prices;shutdown=true").transact()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed over JDBC.

    Reads are range-partitioned across connections on the indexed ``split_column``. If ``spread_by`` is set,
    ``split_column`` is a uniformly distributed hash of that column, added on write and dropped on read.
    """

    database: Database
    name: str
    split_column: str = "split_key"
    spread_by: str | None = None

    def __post_init__(self) -> None:
        if not TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"not a plain table name: {self.name!r}")

    def read(self) -> DataFrame:
        """Read all rows in parallel."""
        database = self.database
        quoted_column = database.dialect.quoteIdentifier(self.split_column)
        low, high = database.query_row(
            f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {self.name}"
        )
        reader = database.reader().options(dbtable=self.name, fetchsize=10_000)
        if low != high:
            reader = reader.options(
                partitionColumn=self.split_column,
                lowerBound=low,
                upperBound=high,
                numPartitions=database.connections,
            )
        return (
            reader.load().drop(self.split_column) if self.spread_by else reader.load()
        )

    def recreate(self, schema: str) -> None:
        """Drop the table and recreate it empty, with the NOT NULL constraints of ``schema``."""
        self._create(self._spread(create_empty_df(self.database.spark, schema)))

    def replace(self, df: DataFrame) -> int:
        """Atomically replace the table with the contents of ``df``, and return the number of rows written."""
        with self._staged(self._spread(df)) as (staging_table, row_count):
            drop_statements = (
                [f"DROP TABLE {self.name}"]
                if self.database.has_table(self.name)
                else []
            )
            self.database.transact(
                self._index(staging_table),
                *drop_statements,
                self.database.rename_statement(staging_table, self.name),
            )
        return row_count

    def append(self, df: DataFrame, *extra_statements: str) -> int:
        """Append ``df`` and run ``extra_statements`` in the same transaction. Return the number of rows appended."""
        df = self._spread(df)
        if not self.database.has_table(self.name):
            self._create(df.limit(0))
        columns = ", ".join(map(self.database.dialect.quoteIdentifier, df.columns))
        with self._staged(df) as (staging_table, row_count):
            self.database.transact(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
                *extra_statements,
            )
        return row_count

    def _spread(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.split_column, F.hash(self.spread_by))
            if self.spread_by
            else df
        )

    def _create(self, empty_df: DataFrame) -> None:
        self.database.write(empty_df, self.name)
        self.database.transact(self._index(self.name))

    def _index(self, table: str) -> str:
        quoted_column = self.database.dialect.quoteIdentifier(self.split_column)
        return (
            f"CREATE INDEX split_{uuid.uuid4().hex[:20]} ON {table} ({quoted_column})"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Write each row of ``df`` exactly once to a new staging table, and yield the table name and row count.

        A task that fails just after committing is retried and inserts duplicate rows. The row count check
        detects this, and the staging table is then rewritten.
        """
        df = materialize(df)
        expected_count = df.count()
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        try:
            for _ in range(MAX_STAGING_ATTEMPTS):
                self.database.write(df, staging_table)
                (actual_count,) = self.database.query_row(
                    f"SELECT COUNT(*) AS stored FROM {staging_table}"
                )
                if actual_count == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"{self.name}: {expected_count} rows were sent, but {actual_count} arrived"
                )
            yield staging_table, expected_count
        finally:
            if self.database.has_table(staging_table):
                self.database.transact(f"DROP TABLE {staging_table}")
