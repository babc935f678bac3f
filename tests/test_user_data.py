"""Exported user data holds every stored document of those who asked, unchanged, and of nobody else."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from docmarts.plans.profiles import USER_TABLES
from docmarts.plans.user_data import export_users
from docmarts.session import run_dir


def plain(value):
    """A stored value as JSON gives it back."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc)
    return value


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_export_equals_the_stored_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist() for n in USER_TABLES}
    asked = {r["user_id"] for rows in tables.values() for r in rows if r["user_id"] is not None and r["user_id"] % 20 == 0}
    owners = {}
    for r in tables["user_sessions"]:
        if r["user_id"] in asked and r["session_id"]:
            owners.setdefault(r["session_id"], set()).add(r["user_id"])
    want = {}
    for name, rows in tables.items():
        for r in rows:
            users = {r["user_id"]} & asked
            if name == "event_logs" and r["user_id"] is None:
                users = owners.get(r["session_id"], set())
            for user in users:
                want[user, name, r["_id"]] = {k: plain(v) for k, v in r.items() if k != "_id" and v is not None}

    target = f"{run_dir(spark, 'user-data')}/exported"
    users = spark.createDataFrame([(u,) for u in [*asked, *asked, None, -1]], "user_id long")
    found = export_users(spark, folder, users, target).collect()
    got = {}
    for r in found:
        document = json.loads(r.document)
        if "generated_at" in document:
            document["generated_at"] = dt.datetime.fromisoformat(document["generated_at"])
        got[r.user_id, r.collection, r.document_id] = document
    assert len(found) == len(got) and got == want and want
    folders = {f for f in os.listdir(target.removeprefix("file:")) if f.startswith("user_id=")}
    assert folders == {f"user_id={user}" for user, *_ in want}


def test_nobody_asks(spark, small_dir):
    users = spark.createDataFrame([], "user_id long")
    assert export_users(spark, small_dir, users, f"{run_dir(spark, 'user-data')}/exported").count() == 0
