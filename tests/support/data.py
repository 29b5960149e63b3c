"""Build, read and compare tables."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallygate.definitions import build_definition_sql
from tallygate.operators.distributed.sizing import GROUP_ROWS_SETTING
from tallygate.sources.tables import SCHEMAS, table_path

START = datetime(2024, 3, 1, tzinfo=UTC)
HOT_KEY_SETTINGS = {GROUP_ROWS_SETTING: "10"}


def at(minutes):
    """Return a test event timestamp the given number of minutes after `START`."""
    return START + timedelta(minutes=minutes)


def arrow_table(ddl, rows):
    """Build an Arrow table from a Spark DDL schema and row dictionaries. Missing columns are null."""
    columns = ddl.replace(":", "").replace("timestamp", "timestamptz")
    closing_tokens, duckdb_ddl = [], ""
    for char in columns.replace("array<", "[").replace("struct<", "{"):
        if char in "[{":
            closing_tokens.append("[]" if char == "[" else ")")
        duckdb_ddl += (
            closing_tokens.pop()
            if char == ">"
            else {"[": "", "{": "struct("}.get(char, char)
        )
    with duckdb.connect() as connection:
        connection.execute(f"SET TimeZone = 'UTC'; CREATE TABLE shape ({duckdb_ddl})")
        schema = pa.table(connection.table("shape")).schema
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, *rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        arrow_table(SCHEMAS[table_name], rows), SCHEMAS[table_name]
    )


class Dataset:
    """A directory of input tables stored as Parquet."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)

    @classmethod
    def write(cls, data_dir, **tables):
        Path(data_dir).mkdir(parents=True, exist_ok=True)
        for name, ddl in SCHEMAS.items():
            pq.write_table(
                arrow_table(ddl, tables.get(name, [])), table_path(data_dir, name)
            )
        return cls(data_dir)

    def rows(self, table_name):
        return pq.read_table(table_path(self.dir, table_name)).to_pylist()

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.read_parquet(table_path(self.dir, name)).create_view(name)
        return connection

    def defined(self, name, **overrides):
        """Run a SQL definition and return its rows. Tables in `overrides` replace definitions of the same name."""
        with self._database.cursor() as cursor:
            for table_name, table in overrides.items():
                cursor.register(table_name, table)
            return pa.table(
                cursor.sql(build_definition_sql(name, overrides))
            ).to_pylist()


def collect_rows(result):
    """Collect a DataFrame as a list of dictionaries. Lists are returned unchanged."""
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def index_by(key, result, value=None):
    """Index rows, or only their `value` column, by the `key` column, which must be unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row[value] if value else row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def sorted_tuples(result, *columns):
    """Return rows as tuples of the given columns (all by default), sorted ascending with nulls last."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_rows(result)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def frozen(value):
    """Convert a nested value to a hashable form."""
    if isinstance(value, dict):
        return tuple((name, frozen(item)) for name, item in sorted(value.items()))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(map(frozen, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that both results have the same rows and duplicate counts, excluding the columns in `ignoring`."""
    actual_counts, expected_counts = (
        Counter(
            frozen({name: value for name, value in row.items() if name not in ignoring})
            for row in collect_rows(result)
        )
        for result in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (len(unexpected) or len(missing)), (
        f"{len(unexpected)} unexpected: {sorted(unexpected, key=str)[:2]}\n"
        f"{len(missing)} missing: {sorted(missing, key=str)[:2]}"
    )
