"""Simulate a job crash by injecting a failure at a specific write."""

from contextlib import contextmanager

import pytest

from tallygate.sinks.tables import BatchLog, OutputTable


@contextmanager
def stopping_at(table_name, write_number=0, after=False):
    """Inject a failure just before or after the given write to a table or log, and assert that the block raises it."""

    def inject_failure(original_write):
        def write_or_fail(table, rows, number, *args):
            is_target = (
                table.folder.uri.endswith(f"/{table_name}") and number == write_number
            )
            if after or not is_target:
                original_write(table, rows, number, *args)
            if is_target:
                raise RuntimeError("stopped on purpose")

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        for sink_class in (OutputTable, BatchLog):
            patch.setattr(sink_class, "_write", inject_failure(sink_class._write))
        yield
