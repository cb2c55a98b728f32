"""Files and edits replayed in the order of their events, against a version that applies them one by one."""

import datetime as dt

import brute
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedsync import jobs
from feedsync.schemas import  KEY

STATE = ["yaml_position", *brute.CONTENT]


def keyed(rows):
    return {(r["resource_name"], r["slug"]): {c: r[c] for c in STATE} for r in rows}


def test_feed_history(spark, folder):
    found = {(r["resource_name"], r["slug"], r["state_no"]): (r["valid_from"], r["valid_to"], {c: r[c] for c in STATE})
             for r in jobs.feed_history(spark, folder).collect()}
    assert found == brute.feed_history(folder)
    current = {key[:2] for key, state in found.items() if state[1] is None}
    assert current == {tuple(r) for r in jobs.apply_changes(spark, folder).select(*KEY).collect()}
