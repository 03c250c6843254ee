"""The command line generates a corpus and publishes the reports over it."""

from __future__ import annotations

import json

from loglens import workspace
from loglens.__main__ import main


def test_generate_then_publish(spark, capsys):
    root = workspace.new_folder(spark, "test-cli")
    main(["generate", "--lines", "20000", "--output", f"{root}/raw", "--shards", "4", "--gzip"])
    main(["publish", "--input", f"{root}/raw", "--output", f"{root}/out", "--top-k", "50"])
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["physical_lines"] == 20000
    assert summary["unaccounted"] == 0
    assert summary["rows_parsed"] + summary["rows_rejected"] + summary["blank_lines"] == 20000
    assert summary["top_users_rows"] == 50
    assert summary["endpoint_stats_rows"] == 56 and summary["service_health_rows"] == 30
