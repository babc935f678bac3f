"""Reading JSON Lines exports: inferred fields, declared types, mixed list and scalar."""

from __future__ import annotations

import json
import os
import tempfile

from docmarts.plans.staging import SPECS, transform
from docmarts.sources.collections import read_collection


def test_json_lines_with_mixed_field_and_unknown_field(spark):
    folder = tempfile.mkdtemp(prefix="docmarts-json-")
    path = os.path.join(folder, "user_sessions.jsonl")
    # Made-up documents: the second carries a scalar where a list is expected.
    docs = [
        {"_id": "a", "_seq": 1, "session_id": "s1", "user_id": 7, "start_time": "2025-01-01T10:00:00Z",
         "pages_visited": ["/a", "/b"], "actions": ["view"], "campaign": "x"},
        {"_id": "b", "_seq": 2, "session_id": "s2", "user_id": 8, "start_time": "",
         "pages_visited": "/only", "actions": []},
    ]
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    df = read_collection(spark, path, "user_sessions", fmt="json")
    types = dict(df.dtypes)
    assert types["pages_visited"] == "array<string>" and types["user_id"] == "bigint"
    assert "campaign" in df.columns and "end_time" in df.columns
    rows = {r["session_id"]: r for r in transform(df, SPECS["user_sessions"]).collect()}
    assert rows["s1"]["pages_visited"] == "/a, /b" and rows["s1"]["campaign"] == "x"
    assert rows["s2"]["pages_visited"] == "" and rows["s2"]["start_time"] is None
    assert rows["s2"]["campaign"] == ""
