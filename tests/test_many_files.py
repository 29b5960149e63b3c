"""Tests that uploads and result files are listed and read on executors, never the driver. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameReader

from tallygate.operators.distributed.sizing import GROUP_ROWS_SETTING
from tallygate.plans.handover import hand_over_uploads
from tallygate.session import using_settings
from tests.support.data import index_by, sorted_tuples
from tests.support.invoices import run
from tests.test_reconciliation import make_manual_uploads


@pytest.fixture(autouse=True)
def no_tree_is_listed(spark, monkeypatch):
    """Lower the threshold so three files count as a large input, and fail if a reader sets `recursiveFileLookup`."""

    def checked_options(reader, original_options=DataFrameReader.options, **options):
        assert "recursiveFileLookup" not in options
        return original_options(reader, **options)

    monkeypatch.setattr(DataFrameReader, "options", checked_options)
    with using_settings(spark, {GROUP_ROWS_SETTING: "4"}):
        yield


def test_uploads_are_handed_over_and_indexed(spark, tmp_path, out_dir):
    data = make_manual_uploads(tmp_path / "data", ["a.csv", "b.csv"])
    index = hand_over_uploads(spark, data.dir, out_dir)
    assert sorted_tuples(index, "run_id", "source_name", "line_count") == [
        (1, "a.csv", 2),
        (2, "b.csv", 2),
    ]
