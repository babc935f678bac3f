"""Loads and marts on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from docmarts.plans import marts
from docmarts.plans.common import staged_rows
from docmarts.sinks.jdbc import jdbc_frame
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


def test_jdbc_frame_turns_lists_into_json_text(spark, odd_dir):
    staged = staged_rows(spark, odd_dir, "support_tickets")
    out = jdbc_frame(staged)
    assert dict(out.dtypes)["messages"] == "string"
    assert dict(out.dtypes)["created_at"] == "timestamp_ntz"
    import json
    for before, after in zip(staged.orderBy("ticket_id").collect(), out.orderBy("ticket_id").collect()):
        if before["messages"] is None:
            assert after["messages"] is None
        else:
            assert json.loads(after["messages"]) == list(before["messages"])
