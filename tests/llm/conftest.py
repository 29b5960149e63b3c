"""Fixtures that expose the sample corpus as Python objects and as a DuckDB view."""

import duckdb
import pytest

from tallygate.sources.tables import table_path


@pytest.fixture(scope="session")
def texts(sample):
    """The text of each sample document, keyed by `doc_id`."""
    return {row["doc_id"]: row["text"] for row in sample.rows("documents")}


@pytest.fixture
def database(sample):
    """A DuckDB connection with the sample corpus registered as the `documents` view."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample.dir, "documents")).create_view(
            "documents"
        )
        yield connection
