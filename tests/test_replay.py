"""Recovery of quarantined lines."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from loglens import queries as q
from loglens import workspace
from loglens.plans import incremental, replay
from loglens.sinks.parquet import write_table
from loglens.sources import tables
from tests import linecheck

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def repaired(line: str) -> str:
    """The repair by way of a JSON parser."""
    text = line.lstrip(" \t\r\n")
    try:
        value, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return line
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    if not isinstance(value, dict):
        return line
    for name in ("status", "latency_ms", "bytes"):
        if isinstance(value.get(name), str) and NUMBER.fullmatch(value[name]):
            value[name] = json.loads(value[name])
    return json.dumps(value)


def test_repairs_of_single_lines(spark):
    # Invented lines.
    good = '{"ts":"2026-06-01T10:00:00Z","status":503,"latency_ms":1.5,"user_id":"u1"}'
    cases = {
        f" [ {good} ] rest": 503,
        '[{"ts":"2026-06-01T10:00:00Z","status":"404","bytes":"12"}]': 404,
        '{"ts":"2026-06-01T10:00:00Z","status" : "200","latency_ms":"1e3"}': 200,
        '{"ts":"2026-06-01T10:00:00Z","status":200,"latency_ms":"12ms"}': None,
        '{"ts":"2026-06-01T10:00:00Z","status":" 200"}': None,
        '{"ts":"2026-06-01T10:00:00Z","status":"0200"}': None,
        '{"ts":"2026-06-01T10:00:00Z","status":"200.5"}': None,
        '{"ts":"2026-06-01T10:00:00Z","status":"99999999999"}': None,
        f"[{good},{good}]": None,
        f"[[{good}]]": None,
        f"[{good}": None,
        f"[{good},]": None,
        "[]": None,
        '{"ts":null,"status":"200"}': None,
        '{"ts":"soon","status":"200"}': None,
        good[:-9]: None,
    }
    rows = [("s", i, line) for i, line in enumerate(cases)]
    found = replay.recoverable(spark.createDataFrame(rows, "shard string, line_no long, raw_line string"))
    assert {r.line_no: r.status for r in found.collect()} == {i: status for i, status in enumerate(cases.values()) if status}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_recovered_lines_equal_a_plain_repair(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = q.quarantined_lines(spark, tables_dir).collect()
    expected = {}
    for r in lines:
        if linecheck.classify(line := repaired(r.raw_line)) == "accepted":
            o = linecheck.first_object(line)
            expected.setdefault((r.shard, r.line_no), []).append((o["status"], o.get("bytes"), linecheck.text_of(o.get("endpoint"))))
    assert expected
    found = {}
    for r in q.replay_quarantine(spark, tables_dir).collect():
        found.setdefault((r.shard, r.line_no), []).append((r.status, r.bytes, r.endpoint))
    assert found == expected


def test_replay_moves_each_line_once(spark, sf001):
    state = workspace.new_folder(spark, "test-replay")
    lines = tables.access_lines(spark, sf001)
    assert replay.replay_quarantine(spark, state) == 0
    incremental.ingest_new_shards(spark, lines, state)
    accepted, rejected = (incremental.committed_rows(spark, state, name).count() for name in ("accepted", "quarantine"))

    # A replay that stopped before its last step has left rows that nobody reads.
    stopped = replay.recoverable(incremental.committed_rows(spark, state, "quarantine")).withColumn("replay", F.lit("stopped"))
    write_table(stopped, incremental.state_paths(state)["recovered"], partition_by=["replay"], mode="append")
    assert incremental.committed_rows(spark, state).count() == accepted

    moved = replay.replay_quarantine(spark, state)
    assert moved == stopped.count() > 0
    assert replay.replay_quarantine(spark, state) == 0
    assert incremental.committed_rows(spark, state).count() == accepted + moved
    left = incremental.committed_rows(spark, state, "quarantine")
    assert left.count() == rejected - moved
    assert left.exceptAll(q.quarantined_lines(spark, sf001)).count() == 0
