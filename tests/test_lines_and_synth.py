"""Raw-line reports and the corpus generators."""

from __future__ import annotations

import collections
import json
import math

import pytest

from loglens import queries as q
from loglens.operators.lines import DUPLICATE_LINE_REPORT_SQL, schema_drift_report
from loglens.plans import corpus
from tests import linecheck
from tests.oracle import assert_same_rows, duck_rows
from tests.test_ingest import _lines


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_duplicate_lines_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(q.duplicate_line_report(spark, d), d, DUPLICATE_LINE_REPORT_SQL)


def _drift_brute_force(raw_lines):
    import json

    known = set(linecheck.FIELDS)
    text_keys = known - {"status", "latency_ms", "bytes"}
    out = collections.defaultdict(lambda: [0, 0, 0])
    for line in raw_lines:
        s = line.lstrip(" \t\r\n")
        if not s.startswith("{"):
            continue
        pairs = []
        try:
            json.JSONDecoder(object_pairs_hook=lambda it: pairs.append(it) or dict(it),
                             parse_constant=linecheck._reject_constant).raw_decode(s)
        except ValueError:
            continue
        for k, v in dict(pairs[-1]).items():
            row = out[k]
            row[0] += 1
            if v is None:
                row[1] += 1
                continue
            ok = True
            if k in text_keys:
                ok = isinstance(v, str)
            elif k == "status":
                ok = linecheck._is_int(v, 32)
            elif k == "latency_ms":
                ok = v == "NaN" or (isinstance(v, (int, float)) and not isinstance(v, bool))
            elif k == "bytes":
                ok = linecheck._is_int(v, 64)
            row[2] += 0 if ok else 1
    return {k: (k in known, *v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_schema_drift_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, rows = duck_rows(d, "SELECT line FROM access_lines")
    want = _drift_brute_force([r[0] for r in rows])
    got = {r.key_name: (r.known, r.lines, r.null_lines, r.wrong_type_lines)
           for r in q.schema_drift_report(spark, d).collect()}
    assert got == want


def test_schema_drift_line_cases(spark):
    # Made-up lines covering repeated keys, nested values and wrong types.
    texts = ['{"ts":1,"status":"200","extra":{"a":1},"extra":null}', '{"latency_ms":"NaN","bytes":2.0}', "[]",
             '{"st\\u0061tus":3000000000} tail', '{"bare":NaN}', "{'quoted':1}"]
    got = {r.key_name: tuple(r)[1:] for r in schema_drift_report(_lines(spark, texts)).collect()}
    assert got == {
        "ts": (True, 1, 0, 1), "status": (True, 2, 0, 2), "extra": (False, 1, 1, 0),
        "latency_ms": (True, 1, 0, 0), "bytes": (True, 1, 0, 1),
    }


def _within(share, p, n, floor_pts):
    return abs(share - p) <= max(floor_pts, 4 * math.sqrt(p * (1 - p) / n))


def test_synthesized_corpus_files(spark, sf01):
    df = q.synthesize_log_corpus(spark, sf01)
    assert df.count() == 30000
    assert df.select("shard").distinct().count() == 8
    reasons = {r.reason for r in df.select("reason").distinct().collect()}
    assert reasons <= {"accepted", "blank", "malformed"}
