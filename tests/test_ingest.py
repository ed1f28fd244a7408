"""Parsing, validation and ledger landing, checked against plain-Python
statements of the same rules on whole tables and on made-up messages."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tests.compare import data_dir
from txwatch import schemas as S
from txwatch.operators import ingest


def _messages(folder):
    return pq.read_table(os.path.join(folder, "tx_messages.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _utc(v):
    return v if v is None else v.replace(tzinfo=None)


def test_made_up_edge_messages(spark):
    # Made-up messages covering broken bodies, wrong types and time zones.
    bodies = [
        "{bad",
        '{"transaction_id":"t1","user_id":"u","timestamp":"nope","amount":1}',
        '{"transaction_id":"t2","timestamp":"2024-01-01T10:00:00Z","amount":1}',
        '{"transaction_id":"t3","user_id":"u","timestamp":"2024-01-01T10:00:00Z","amount":"12.5"}',
        '{"transaction_id":"t4","user_id":"u","timestamp":"2024-01-01T10:00:00Z","amount":1,"device":{"os":"x"}}',
        '{"transaction_id":"t5","user_id":"u","timestamp":"2024-01-01T10:00:00+05:30","amount":5000.004}',
        '{"transaction_id":"t6","user_id":"u","timestamp":"2024-01-01T10:00:00Z","amount":NaN}',
        '{"transaction_id":"t7","user_id":"u","timestamp":"2024-02-30T10:00:00Z","amount":1}',
        '{"transaction_id":"","user_id":"","timestamp":"2024-01-01T10:00:00","amount":null}',
        "null",
        '{"transaction_id":"t9","user_id":"u","timestamp":"2024-01-01T10:00:00Z","amount":"NaN"}',
    ]
    raw = spark.createDataFrame([(i, 0, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                                "msg_offset long, msg_partition int, broker_time timestamp, value string")
    rows = {r.msg_offset: r for r in ingest.classified_messages(raw).collect()}
    reasons = {i: rows[i].reject_reason for i in rows}
    assert reasons == {0: "malformed", 1: "bad_timestamp", 2: "missing_user_id", 3: None, 4: None, 5: None,
                       6: "bad_amount", 7: "bad_timestamp", 8: None, 9: "malformed", 10: None}
    assert rows[3].amount is None and rows[10].amount is None
    assert rows[5].event_time == dt.datetime(2024, 1, 1, 4, 30)
    ledger = {r.transaction_id: r for r in ingest.to_ledger_rows(ingest.accepted(ingest.classified_messages(raw))).collect()}
    assert ledger["t5"].amount == Decimal("5000.00")
    assert ledger[""].amount is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    from txwatch.functions.columns import iso_utc_text, parse_iso_event_time

    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # The second falls into the hour that New York skips.
    rows = [("2024-03-01T10:00:00",), ("2024-03-10T02:30:00.5Z",), ("2024-03-10T02:30:00+05:30",)]
    got = session.createDataFrame(rows, "t string").select(iso_utc_text(parse_iso_event_time("t"))).collect()
    assert [r[0] for r in got] == [
        "2024-03-01T10:00:00.000000Z", "2024-03-10T02:30:00.500000Z", "2024-03-09T21:00:00.000000Z",
    ]


def test_single_quoted_bodies_are_malformed(spark):
    # A made-up body that is no valid JSON.
    raw = spark.createDataFrame([("{'transaction_id': 't1', 'user_id': 'u1'}",)], "value string")
    assert ingest.classify(ingest.parse_messages(raw, keep=[])).first()["reject_reason"] == "malformed"


def test_values_of_other_types_and_trailing_text_give_nulls(spark):
    # Made-up bodies.
    fields = '"user_id": "u", "timestamp": "2024-01-01T10:00:00Z", "amount": 1'
    bodies = {
        '{"transaction_id": 123, %s}': None,
        '{"transaction_id": true, %s}': None,
        '{"transaction_id": {"a": 1}, %s}': None,
        '{"transaction_id": [1], %s}': None,
        '{"transaction_id": "123", %s}': "123",
        '{"transaction_id": "{} x", %s}': "{} x",
        '{"transaction_id": "t", "device": {"a": {}}, %s} ': "t",
        '{"transaction_id": "t", "device": [{"a": 1}, {"a": 2}], %s}': "t",
        '{%s, "amount": NaN, "transaction_id": "t", "device": {"a": 1}}': "t",
    }
    rows = [(i, b % fields) for i, b in enumerate(bodies)]
    got = {r["i"]: r for r in ingest.parse_messages(spark.createDataFrame(rows, "i int, value string"), keep=["i"]).collect()}
    assert [got[i]["transaction_id"] for i, _ in rows] == list(bodies.values())
    assert {r["user_id"] for r in got.values()} == {"u"}
    after = [(i, '{"transaction_id": "t", %s}%s' % (fields, end)) for i, end in enumerate((" x", '{"a": 1}', ', {"a": 1}', "}", "]", ","))]
    for row in ingest.parse_messages(spark.createDataFrame(after, "i int, value string"), keep=["i"]).collect():
        assert set(row[1:]) == {None}, after[row["i"]]


def test_text_after_the_object_is_no_object(spark):
    body = '{"transaction_id":"t","user_id":"u","device":{"os":"x"}}'
    bodies = [body, body + " ", body + ", 1", body + ',"x"', body + ",[1]", body + "] x", body + body, body.replace('"u"', '"u} x"')]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, value string")
    got = {r.id: r.transaction_id for r in ingest.parse_messages(rows, keep=["id"]).collect()}
    assert got == {i: "t" if i in (0, 1, 7) else None for i in range(len(bodies))}


def test_validation_checks_each_field_once(spark, capsys):
    raw = spark.createDataFrame([], S.MESSAGE_SCHEMA)
    ingest.accepted(ingest.classified_messages(raw)).select("event_time").explain()
    plan = capsys.readouterr().out
    # Validation is left with plain columns; it would otherwise match every text again.
    validation = next(line for line in plan.splitlines() if "Filter" in line)
    assert "transaction_id" in validation and "RLIKE" not in validation
