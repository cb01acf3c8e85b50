"""Streaming decode equals the batch decode, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from gridforce.plans import jobs
from gridforce.session import read_table
from gridforce.sources.raw import DECODED_COLUMNS
from gridforce.streaming.decode import start_decode
from tests.compare import assert_same_rows


def test_restart_without_loss_or_double_rows(spark, small):
    values = read_table(spark, small, "raw_values")
    files = read_table(spark, small, "archive_files")
    incoming = tempfile.mkdtemp(prefix="incoming-")
    run = tempfile.mkdtemp(prefix="stream-")
    parts = [values.where(f"file_id % 4 = {k}") for k in range(4)]
    # The last file repeats rows already delivered, as a re-sent download would.
    parts.append(values.where("file_id % 4 = 0").limit(200))
    for k, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(incoming, f"part{k}"))
    q = start_decode(spark, os.path.join(incoming, "part*"), files, os.path.join(run, "sink"),
                     os.path.join(run, "ckpt"))
    q.awaitTermination()
    for k, p in enumerate(parts[2:], start=2):
        p.write.parquet(os.path.join(incoming, f"part{k}"))
    q = start_decode(spark, os.path.join(incoming, "part*"), files, os.path.join(run, "sink"),
                     os.path.join(run, "ckpt"))
    q.awaitTermination()
    # No state grows with the rows that have arrived.
    assert not q.lastProgress["stateOperators"]
    got = [r.asDict() for r in spark.read.parquet(os.path.join(run, "sink")).collect()]
    want = [r.asDict() for r in jobs.decode_raw_values(spark, small).collect()]
    assert_same_rows(got, want, list(DECODED_COLUMNS))
