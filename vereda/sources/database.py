"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from vereda.session import is_local_mode
from vereda.storage import files
from vereda.storage.scratch import new_scratch_path

URL_SETTING = "spark.vereda.jdbc.url"
JDBC_BATCH_SIZE = 10_000

# Standard SQLSTATE classes for constraint violations (23), transaction rollbacks (40) and undefined objects (42).
_CONFLICT_SQLSTATES = ("23", "40")
_UNDEFINED_OBJECT_SQLSTATE = "42"


class TransactionConflict(RuntimeError):
    """A statement was rolled back because it violated a constraint or conflicted with another transaction."""


def _get_sqlstate(error: Py4JJavaError) -> str:
    cause = error.java_exception
    return (cause.getSQLState() if "getSQLState" in dir(cause) else None) or ""


class Connection:
    """A driver-side JDBC connection for statements that transfer no bulk data. Each runs in its own transaction."""

    def __init__(self, connection):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def quoted(self, column: str) -> str:
        return (
            f"{self._quote}{column.replace(self._quote, 2 * self._quote)}{self._quote}"
        )

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._connection.createStatement()) as statement:
            try:
                return statement.executeUpdate(sql)
            except Py4JJavaError as error:
                if _get_sqlstate(error).startswith(_CONFLICT_SQLSTATES):
                    raise TransactionConflict(
                        error.java_exception.getMessage()
                    ) from error
                raise

    def numbers(self, sql: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def has_table(self, table: str) -> bool:
        try:
            self.numbers(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _get_sqlstate(error).startswith(_UNDEFINED_OBJECT_SQLSTATE):
                return False
            raise
        return True


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Connect through Spark's JDBC connection factory, so drivers and options resolve as they do for its reader."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        options = spark._jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        factory = jvm_sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory
        with closing(
            factory(jvm_sql.execution.datasources.jdbc.JDBCOptions(options)).apply(-1)
        ) as connection:
            yield Connection(connection)

    def write(
        self, df: DataFrame, table: str, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Append rows. Tasks commit independently, so a rerun task inserts duplicates; ``KeyedTable`` prevents that.

        A missing table is created with the given ``column_types``, and the database's default types otherwise.
        """
        writer = df.repartition(self.connections).write.options(
            batchsize=JDBC_BATCH_SIZE
        )
        if column_types:
            columns_ddl = ", ".join(
                f"`{name}` {sql_type}" for name, sql_type in column_types.items()
            )
            writer = writer.option("createTableColumnTypes", columns_ddl)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def scan(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read a full table or view, partitioned by ``key``. The bounds set the stride and do not filter rows."""
        reader = spark.read.options(fetchsize=JDBC_BATCH_SIZE)
        return reader.jdbc(
            self.url,
            table,
            key,
            lower_bound,
            upper_bound,
            self.connections,
            properties=dict(self.properties),
        )


def get_default_url(spark: SparkSession) -> str:
    """Return the session's configured JDBC URL, falling back to a new embedded Derby database in local mode.

    The embedded database lasts for the lifetime of the application. It is stored in the shared scratch
    directory if that is on the local filesystem, and in memory otherwise.
    """
    configured_url = spark.conf.get(URL_SETTING, None)
    if configured_url:
        return configured_url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"pass a JDBC URL, or set {URL_SETTING}, for a database that every executor can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database_dir = new_scratch_path(spark, "database")
    location = urlsplit(database_dir)
    if location.scheme not in ("", "file"):
        return f"jdbc:derby:memory:{location.path};create=true"
    files.create_marker(spark, f"{database_dir}/_EMBEDDED")
    files.remove_at_exit(spark, database_dir)
    return f"jdbc:derby:{location.path}/data;create=true"
