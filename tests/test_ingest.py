"""Line classification, the tolerant scan, accepted rows and the line accounting."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from loglens import queries as q
from loglens.operators import ingest
from tests import linecheck

T = '"ts":"2024-05-06T07:08:09Z"'

# Hand-made log lines, invented for this test, each with the reason it must receive.
LINE_CASES = [
    ('{%s,"status":200,"latency_ms":1.5}' % T, "accepted"),
    ('{%s,"status":200,"zz":1}' % T, "accepted"),
    ('{%s,"status":200,"user_id":7}' % T, "accepted"),
    ('{%s,"status":200,"latency_ms":"NaN"}' % T, "accepted"),
    ('{%s,"status":200} junk' % T, "accepted"),
    ('{%s,"status":200}{%s,"status":500}' % (T, T), "accepted"),
    ('  \t{%s,"status":200}' % T, "accepted"),
    ('{"st\\u0061tus":200,%s}' % T, "accepted"),
    ('{"ts":"2024-05-06 07:08:09.5","status":200}', "accepted"),
    ('{"ts":"2024-05-06T07:08:09.123456+02:00","status":200}', "accepted"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "blank"),
    (" \r", "blank"),
    ("{'ts':'2024-05-06T07:08:09Z','status':200}", "malformed"),
    ("{oops", "malformed"),
    ('{%s,"endpoint":' % T, "malformed"),
    ("42", "malformed"),
    ("null", "malformed"),
    ('{"ts":null,"status":"x","latency_ms":"NaN"}', "malformed"),
    ('{%s,"status":"200"}' % T, "malformed"),
    ('{%s,"status":200.0}' % T, "malformed"),
    ('{%s,"status":true}' % T, "malformed"),
    ('{%s,"status":3000000000}' % T, "malformed"),
    ('{%s,"status":200,"latency_ms":"slow"}' % T, "malformed"),
    ('{%s,"status":200,"latency_ms":"Infinity"}' % T, "malformed"),
    ('{%s,"status":200,"latency_ms":NaN}' % T, "malformed"),
    ('{%s,"status":200,"latency_ms":[1,2]}' % T, "malformed"),
    ('{%s,"status":200,"bytes":9223372036854775808}' % T, "malformed"),
    ('{%s,"status":200,"bytes":1.5}' % T, "malformed"),
    ('[{%s,"status":200},{%s,"status":500}]' % (T, T), "malformed"),
    ("[]", "malformed"),
    ('{"status":200}', "missing_ts"),
    ("{}", "missing_ts"),
    ('{"TS":"2024-05-06T07:08:09Z","status":200}', "missing_ts"),
    ('{"ts":null,"status":200}', "missing_ts"),
    ("{%s}" % T, "missing_status"),
    ('{%s,"status":null}' % T, "missing_status"),
    ('{"ts":"noon-ish","status":200}', "bad_ts"),
    ('{"ts":"","status":200}', "bad_ts"),
    ('{"ts":"2026-13-45T99:00:00Z","status":200}', "bad_ts"),
    ('{"ts":"2026-02-30T00:00:00Z","status":200}', "bad_ts"),
    ('{"ts":"2024-05-06T25:00:00Z","status":200}', "bad_ts"),
    ('{"ts":"06/01/2026 03:04:05","status":200}', "bad_ts"),
    ('{"ts":1780272000,"status":200}', "bad_ts"),
    ('{"ts":"2024-05-06T07:08:09.1234567Z","status":200}', "bad_ts"),
]


def _lines(spark, texts):
    rows = [("made-up-shard", i + 1, dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, landed_at timestamp, line string")


def test_line_cases(spark):
    texts = [t for t, _ in LINE_CASES]
    got = {r.line_no: r.reason for r in ingest.classify_lines(_lines(spark, texts)).collect()}
    for i, (text, want) in enumerate(LINE_CASES):
        assert got[i + 1] == want, (text, got[i + 1], want)
        assert linecheck.classify(text) == want, text


def test_line_cases_cached_and_projected(spark):
    """The reason does not change when the classified frame is cached or narrowly projected."""
    texts = [t for t, _ in LINE_CASES]
    classified = ingest.classify(_lines(spark, texts)).cache()
    try:
        accepted = {r.line_no for r in ingest.accepted_records(classified).select("line_no").collect()}
        want = {i + 1 for i, (_, w) in enumerate(LINE_CASES) if w == "accepted"}
        assert accepted == want
    finally:
        classified.unpersist()


def _raw_lines(tables_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT shard, line_no, line FROM read_parquet('{tables_dir}/access_lines.parquet')").fetchall()


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_classify_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = {(s, n): linecheck.classify(line) for s, n, line in _raw_lines(d)}
    got = {(r.shard, r.line_no): r.reason for r in q.classify_lines(spark, d).collect()}
    assert len(got) == len(want)
    diff = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not diff, diff[:10]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_scan_and_accepted_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    raw = {(s, n): line for s, n, line in _raw_lines(d)}
    scan = {(r.shard, r.line_no): r for r in q.scan_jsonl_logs(spark, d).collect()}
    assert set(scan) == {k for k, line in raw.items() if linecheck.classify(line) != "blank"}
    for k, r in scan.items():
        reason = linecheck.classify(raw[k])
        if reason == "malformed":
            assert r.corrupt == raw[k] and all(r[f] is None for f in linecheck.FIELDS)
            continue
        obj = linecheck.first_object(raw[k])
        assert r.corrupt is None
        for f in linecheck.FIELDS:
            v = obj.get(f)
            if f == "latency_ms" and v == "NaN":
                v = float("nan")
            elif f in ("status", "latency_ms", "bytes"):
                v = None if v is None else (float(v) if f == "latency_ms" else v)
            else:
                v = linecheck.text_of(v)
            assert _same(r[f], v), (k, f, r[f], v)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        accepted = {(r.shard, r.line_no): r for r in q.accepted_requests(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert set(accepted) == {k for k, line in raw.items() if linecheck.classify(line) == "accepted"}
    for k, r in accepted.items():
        obj = linecheck.first_object(raw[k])
        want_ts = linecheck.parse_instant(linecheck.text_of(obj["ts"])).replace(tzinfo=None)
        assert r.ts == want_ts, (k, r.ts, want_ts)
        assert r.is_error == int(r.status >= 500)
        assert r.is_client_error == int(400 <= r.status <= 499)


def test_row_accounting_reconciles(spark, sf01):
    acct = q.row_accounting(spark, sf01).collect()[0]
    by_shard = q.accounting_by_shard(spark, sf01).collect()
    assert acct.unaccounted == 0
    assert acct.physical_lines == q.count_physical_lines(spark, sf01).collect()[0].physical_lines
    for col in ("physical_lines", "rows_parsed", "rows_rejected", "blank_lines"):
        assert sum(r[col] for r in by_shard) == acct[col]
    quarantined = q.quarantined_lines(spark, sf01).count()
    assert quarantined == acct.rows_rejected
    assert q.accepted_requests(spark, sf01).count() == acct.rows_parsed


def test_row_accounting_of_empty_input(spark):
    acct = ingest.row_accounting(ingest.classify(_lines(spark, []))).collect()[0]
    assert tuple(acct) == (0, 0, 0, 0, 0, 0.0)


def test_parse_event_time_rows(spark, sf01):
    rows = q.parse_event_time(spark, sf01).collect()
    raw = {(s, n): line for s, n, line in _raw_lines(sf01)}
    keys = {(r.shard, r.line_no) for r in rows}
    want = set()
    for k, line in raw.items():
        if linecheck.classify(line) in ("blank", "malformed"):
            continue
        if linecheck.first_object(line).get("ts") is not None:
            want.add(k)
    assert keys == want
    for r in rows:
        assert (r.ts is None) == (linecheck.parse_instant(r.ts_text) is None), r.ts_text


def test_single_parse_in_plan(spark, sf01):
    """Filters on parsed fields must not duplicate the JSON parser in the plan."""
    plan = q.accepted_requests(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1, plan


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_shard_landing_delay_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duckdb.connect()
    raw = con.execute(f"SELECT shard, landed_at, line FROM read_parquet('{d}/access_lines.parquet')").fetchall()
    want: dict = {}
    for shard, landed, line in raw:
        w = want.setdefault(shard, {"landed": landed, "lines": 0, "ok": 0, "events": []})
        w["landed"] = max(w["landed"], landed)
        w["lines"] += 1
        if linecheck.classify(line) == "accepted":
            w["ok"] += 1
            w["events"].append(linecheck.parse_instant(linecheck.text_of(linecheck.first_object(line)["ts"])))
    got = {r.shard: r for r in q.shard_landing_delay(spark, d).collect()}
    assert set(got) == set(want)
    for shard, w in want.items():
        r = got[shard]
        assert (r.physical_lines, r.rows_parsed) == (w["lines"], w["ok"])
        last = max(w["events"])
        assert r.landing_delay_s == pytest.approx((w["landed"] - last).total_seconds(), abs=1e-6)


def test_line_terminators_are_neither_blank_nor_part_of_a_time(spark):
    from loglens.functions.text import is_blank_line
    from loglens.functions.times import parse_iso_instant

    rows = spark.createDataFrame([(" ",), ("\u0085",), (" \t\r",), ("2026-06-01T00:00:00Z\n",)], "line string")
    found = rows.select(is_blank_line("line").alias("blank"), parse_iso_instant("line").alias("at")).collect()
    assert [row.blank for row in found] == [False, False, True, False]
    assert found[3]["at"] is None


def test_shards_are_ingested_whole_and_no_accepted_line_gives_an_empty_table(spark, tmp_path):
    import datetime as dt

    from loglens import queries

    # Made-up lines: one shard whose lines carry different landing times, then only broken lines.
    good = '{"ts": "2026-06-01T00:00:00Z", "status": 200}'
    for name, line, accepted in (("mixed", good, 30), ("broken", "{", 0)):
        rows = [(f"s{i % 3}", i, dt.datetime(2026, 6, 1, i % 10), line) for i in range(30)]
        spark.createDataFrame(rows, "shard string, line_no long, landed_at timestamp, line string").write.parquet(f"{tmp_path}/{name}/access_lines.parquet")
        assert queries.incremental_line_ingest(spark, f"{tmp_path}/{name}").count() == accepted


def test_bare_special_tokens_are_not_json(spark):
    # Made-up values of one more key in an otherwise good line.
    values = {'"region":NaN': "malformed", '"latency_ms":NaN': "malformed", '"latency_ms":"NaN"': "accepted",
              '"latency_ms":"Infinity"': "malformed", '"extra":[1,-Infinity]': "malformed", '"region":"NaN"': "accepted"}
    lines = _lines(spark, [f'{{"ts":"2026-06-01T00:00:00Z","status":200,{v}}}' for v in values])
    got = {r.line: r.reason for r in ingest.classify(lines).collect()}
    assert list(values.values()) == [got[f'{{"ts":"2026-06-01T00:00:00Z","status":200,{v}}}'] for v in values]


def test_numbers_in_text_fields_keep_their_text(spark):
    # Made-up user ids, as written in the line and as expected.
    users = {"1e3": "1e3", "2.50": "2.50", "17": "17", '"2.50"': "2.50", '"1.0E3"': "1.0E3", "-0.10": "-0.10"}
    lines = _lines(spark, [f'{{"client":{{"user_id":7.5}},"ts":"2026-06-01T00:00:00Z","status":200, "user_id": {u}}}' for u in users])
    got = [r.user_id for r in ingest.accepted_records(ingest.classify(lines)).orderBy("line_no").collect()]
    assert got == list(users.values())
