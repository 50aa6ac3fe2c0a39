"""Read and write relational database tables through named JDBC connections."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from millrace.operators.keys import KeyViolationError

CONNECTION_PREFIX = "spark.millrace.connection"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "string": "TEXT",
}


@dataclass(frozen=True)
class Connection:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def find_connection(spark: SparkSession, name: str) -> Connection | None:
    """Return the connection configured by ``spark.millrace.connection.<name>.url``, if any.

    Other settings with the same prefix are passed as JDBC properties.
    """
    prefix = f"{CONNECTION_PREFIX}.{name}."
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    return Connection(settings.pop("url"), settings) if "url" in settings else None


def embedded_connection(spark: SparkSession) -> Connection:
    """Return a connection to a new in-memory Derby database (in-process, so local mode only)."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {CONNECTION_PREFIX}.<name>.url"
        )
    system = spark._jvm.java.lang.System
    system.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Connection(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _column_definitions(schema: StructType, connection: Connection, key: str) -> str:
    type_mapping = _SQL_TYPES | ({"string": "CLOB"} if connection.is_derby else {})
    definitions = []
    for column in schema:
        dtype = column.dataType.simpleString()
        sql_type = (
            dtype if isinstance(column.dataType, DecimalType) else type_mapping[dtype]
        )
        constraint = " NOT NULL" if column.name == key else ""
        definitions.append(f"{_quote_identifier(column.name)} {sql_type}{constraint}")
    return ", ".join(definitions)


class _Transaction:
    """Runs control statements on one open JDBC connection without transferring table rows."""

    def __init__(self, jdbc_conn) -> None:
        self._link = jdbc_conn
        self._statement = jdbc_conn.createStatement()

    def execute(self, sql: str) -> None:
        self._statement.execute(sql)

    def first_integers(self, sql: str, num_columns: int) -> list[int]:
        result_set = self._statement.executeQuery(sql)
        result_set.next()
        return [result_set.getLong(index + 1) for index in range(num_columns)]

    def has_table(self, table: str) -> bool:
        tables = self._link.getMetaData().getTables(
            None, self._link.getSchema(), table, None
        )
        while tables.next():
            if tables.getString("TABLE_NAME") == table:
                return True
        return False

    def drop_table(self, table: str) -> None:
        if self.has_table(table):
            self.execute(f"DROP TABLE {_quote_identifier(table)}")


@contextmanager
def _transaction(spark: SparkSession, connection: Connection) -> Iterator[_Transaction]:
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(connection.properties))
    jdbc_conn = spark._jvm.java.sql.DriverManager.getConnection(
        connection.url, properties
    )
    try:
        jdbc_conn.setAutoCommit(False)
        yield _Transaction(jdbc_conn)
        jdbc_conn.commit()
    finally:
        jdbc_conn.rollback()
        jdbc_conn.close()


def _deduplicate_staging(
    txn: _Transaction, staging: str, key: str, source_count: int
) -> None:
    row_count, distinct_count = txn.first_integers(
        f"SELECT COUNT({key}), COUNT(DISTINCT {key}) FROM {staging}", 2
    )
    if distinct_count != source_count:
        raise KeyViolationError(
            f"{source_count} rows have only {distinct_count} different values of {key}"
        )
    if row_count == distinct_count:
        return
    txn.execute(
        f"ALTER TABLE {staging} ADD COLUMN load_no BIGINT GENERATED ALWAYS AS IDENTITY"
    )
    txn.execute(f"ALTER TABLE {staging} ADD PRIMARY KEY ({key}, load_no)")
    txn.execute(
        f"DELETE FROM {staging} WHERE EXISTS (SELECT 1 FROM {staging} earlier "
        f"WHERE earlier.{key} = {staging}.{key} AND earlier.load_no < {staging}.load_no)"
    )


def _load_staging(
    df: DataFrame,
    connection: Connection,
    table: str,
    staging: str,
    key: str,
    num_partitions: int,
) -> None:
    """Create ``table`` if it does not exist, and load ``df`` into a new ``staging`` table.

    A task retried after committing inserts its rows twice, so the staging table is deduplicated.
    Duplicate keys in ``df`` itself raise ``KeyViolationError``.
    """
    spark = df.sparkSession
    quoted_staging = _quote_identifier(staging)
    definitions = _column_definitions(df.schema, connection, key)
    with _transaction(spark, connection) as txn:
        if not txn.has_table(table):
            primary_key = f"PRIMARY KEY ({_quote_identifier(key)})"
            txn.execute(
                f"CREATE TABLE {_quote_identifier(table)} ({definitions}, {primary_key})"
            )
        txn.drop_table(staging)
        txn.execute(f"CREATE TABLE {quoted_staging} ({definitions})")
    options = {"batchsize": "10000", **connection.properties}
    df.repartition(num_partitions).write.jdbc(
        connection.url, quoted_staging, "append", options
    )
    source_count = df.count()
    with _transaction(spark, connection) as txn:
        _deduplicate_staging(txn, quoted_staging, _quote_identifier(key), source_count)


def write_jdbc(
    df: DataFrame, connection: Connection, table: str, key: str, num_partitions: int = 8
) -> None:
    """Overwrite ``table`` with ``df``, creating it with primary key ``key`` if it does not exist.

    Executors load a staging table in parallel, then one transaction replaces the target's rows, so
    readers see either the old data or the new. Duplicate keys in ``df`` raise an error.
    """
    target = _quote_identifier(table)
    staging = f"load_{uuid.uuid4().hex}"
    columns = ", ".join(map(_quote_identifier, df.columns))
    try:
        _load_staging(df, connection, table, staging, key, num_partitions)
        with _transaction(df.sparkSession, connection) as txn:
            txn.execute(f"LOCK TABLE {target} IN EXCLUSIVE MODE")
            txn.execute(f"DELETE FROM {target}")
            txn.execute(
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {_quote_identifier(staging)}"
            )
    finally:
        with _transaction(df.sparkSession, connection) as txn:
            txn.drop_table(staging)


def merge_jdbc(
    df: DataFrame,
    connection: Connection,
    table: str,
    key: str,
    update_columns: Sequence[str],
    num_partitions: int = 8,
) -> None:
    """Upsert ``df`` into ``table``: insert new keys and set ``update_columns`` for existing ones.

    The table ``<table>_staging`` is dropped, recreated and loaded in parallel. A single ``MERGE``
    statement then applies it atomically, leaving all other rows unchanged.
    """
    staging = f"{table}_staging"
    columns = list(map(_quote_identifier, df.columns))
    _load_staging(df, connection, table, staging, key, num_partitions)
    set_clause = ", ".join(
        f"{name} = s.{name}" for name in map(_quote_identifier, update_columns)
    )
    with _transaction(df.sparkSession, connection) as txn:
        txn.execute(
            f"MERGE INTO {_quote_identifier(table)} t USING {_quote_identifier(staging)} s "
            f"ON t.{_quote_identifier(key)} = s.{_quote_identifier(key)} "
            f"WHEN MATCHED THEN UPDATE SET {set_clause} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
            f"VALUES ({', '.join(f's.{name}' for name in columns)})"
        )


def read_jdbc(
    spark: SparkSession,
    connection: Connection,
    table: str,
    key: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` in parallel, range-partitioned on the integer column ``key``."""
    source = _quote_identifier(table)
    column = _quote_identifier(key)
    with _transaction(spark, connection) as txn:
        lower, upper = txn.first_integers(
            f"SELECT MIN({column}), MAX({column}) FROM {source}", 2
        )
    return spark.read.jdbc(
        connection.url,
        source,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties={"fetchsize": "10000", **connection.properties},
    )
