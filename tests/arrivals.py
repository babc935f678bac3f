"""Deliver a raw table to a stream job as several files, with a stop in between.

The table's rows are cut, in file order, into ``parts`` files.  The first
half of the files is delivered and the job run; then the rest is delivered
and the job run again on the same state folder, so it resumes from its
checkpoint.  ``reverse`` delivers the files in reverse order.
"""

from __future__ import annotations

import os
import time
import uuid

import pyarrow.parquet as pq


def split_table(source_dir: str, name: str, target: str, parts: int, reverse: bool = False) -> list[str]:
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    n = table.num_rows
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(target, f"{name}-part-{i:05d}.parquet.pending")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    return files[::-1] if reverse else files


def deliver(files: list[str]) -> None:
    for f in files:
        final = f[: -len(".pending")]
        os.replace(f, final)
        stamp = time.time()
        os.utime(final, (stamp, stamp))
        time.sleep(0.01)


def run_in_parts(spark, source_dir: str, job, name: str, parts: int = 4, reverse: bool = False, **kw):
    from docmarts.session import shared_dir
    base = os.path.join(shared_dir(spark).replace("file:", ""), "arrivals", uuid.uuid4().hex[:10])
    inbox, state = os.path.join(base, "inbox"), os.path.join(base, "state")
    os.makedirs(inbox)
    files = split_table(source_dir, name, inbox, parts, reverse)
    half = len(files) // 2
    deliver(files[:half])
    job(spark, inbox, state, max_files=1, **kw)
    deliver(files[half:])
    return job(spark, inbox, state, max_files=1, **kw)
