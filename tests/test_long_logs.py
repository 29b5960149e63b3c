"""Tests that data that scales with the message log never passes through the driver. All messages are synthetic."""

import re

import pytest

from tallygate.operators.distributed import joins
from tallygate.plans import change_control, envelopes
from tallygate.sinks.tables import OutputTable
from tests.support import messages
from tests.support.data import Dataset, sorted_tuples


@pytest.fixture
def broadcast_keys(spark, monkeypatch, capsys):
    """Set the broadcast row threshold to zero and return a function that extracts broadcast join keys.

    The keys come from a DataFrame's query plan and from the plans of any earlier checkpoints and table writes.
    """
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = OutputTable._write
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        OutputTable,
        "_write",
        lambda table, df, *args: df.explain() or write(table, df, *args),
    )

    def get_broadcast_keys(df):
        df.explain()
        return " ".join(
            re.findall(r"BroadcastHashJoin \[(.*?)\]", capsys.readouterr().out)
        )

    return get_broadcast_keys


@pytest.fixture
def log(tmp_path):
    plan_request = messages.request(request_id="plan")
    log_rows = [
        messages.message(0, plan_request),
        messages.message(1, messages.request("execution_binding")),
    ]
    log_rows.append(messages.message(2, messages.result(plan_request), "result"))
    return Dataset.write(
        tmp_path, envelope_log=log_rows, registry_snapshots=[messages.snapshot(0)]
    )


def test_chain_audit_does_not_broadcast_requests(spark, log, broadcast_keys):
    findings = envelopes.audit_request_chains(spark, log.dir)
    assert not re.search("request_id|message_id", broadcast_keys(findings))
    assert sorted_tuples(findings, "message_id", "intact") == [(1, True)]


def test_result_binding_does_not_broadcast_requests(spark, log, broadcast_keys):
    report = envelopes.check_result_binding(spark, log.dir)
    assert "request_id" not in broadcast_keys(report)
    assert sorted_tuples(report, "message_id", "status") == [
        (1, "no_result"),
        (2, "bound"),
    ]


def test_close_out_tickets_does_not_broadcast_requests(spark, awkward, broadcast_keys):
    assert "request_id" not in broadcast_keys(
        change_control.close_out_tickets(spark, awkward.dir)
    )


def test_govern_tickets_does_not_broadcast_requests(spark, awkward, broadcast_keys):
    assert "request_id" not in broadcast_keys(
        change_control.govern_tickets(spark, awkward.dir)
    )


def test_result_binding_on_small_log_does_not_broadcast_bindings_or_materialize_claims(
    spark, log, capsys
):
    report = envelopes.check_result_binding(spark, log.dir)
    report.explain()
    assert not re.search(
        "BroadcastHashJoin .*LeftOuter|claims#", capsys.readouterr().out
    )
    assert sorted_tuples(report, "message_id", "status") == [
        (1, "no_result"),
        (2, "bound"),
    ]
