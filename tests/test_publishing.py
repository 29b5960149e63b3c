"""Tests for run folders, republishing and persisted results."""

import csv
import hashlib
import io
import json
from pathlib import Path

import pytest
from hypothesis import settings

from tallygate.operators.distributed import sizing
from tallygate.operators.invoices.normalize import to_lines
from tallygate.session import using_settings
from tests.support.data import (
    HOT_KEY_SETTINGS,
    assert_same_rows,
    index_by,
    make_df,
    collect_rows,
)
from tests.support.invoices import charge, rule, run


def current_files(folders, artifact):
    """Return the contents of an artifact's frozen files as bytes, keyed by path."""
    paths = sorted(
        row["path"]
        for row in collect_rows(folders.frozen.read())
        if row["artifact"] == artifact
    )
    return {
        path: Path(folders.root.removeprefix("file:"), path).read_bytes()
        for path in paths
    }


def test_repartition_for_sort_bounds_partition_size_unless_key_is_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_SORT", 10)
    num_partitions = 2 * sizing.compute_bound_partitions(spark)
    edge_cases = [
        charge(1),
        charge(None),
        charge(None),
        charge(-1, None, run_id=None, description=None),
    ]
    df = make_df(
        spark,
        "invoice_rows",
        *edge_cases,
        *map(charge, range(10 * num_partitions - len(edge_cases)))
    )
    lines = to_lines(sizing.repartition_for_sort(df, "row_id"))
    assert lines.rdd.getNumPartitions() == num_partitions
    assert_same_rows(lines, collect_rows(to_lines(df)))
    assert to_lines(sizing.repartition_for_sort(df.limit(0), "row_id")).isEmpty()

    skewed_df = make_df(spark, "invoice_rows", *[charge(1)] * 11)
    with using_settings(spark, HOT_KEY_SETTINGS):
        assert sizing.repartition_for_sort(skewed_df, "row_id") is skewed_df
