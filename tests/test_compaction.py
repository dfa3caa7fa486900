"""Merged running totals: stops and repeated batches change nothing, and reading stays cheap."""

from __future__ import annotations

import tempfile

import pytest

from visitwatch.streaming import compaction

KEYS = ["campaign_id"]


def _batch(spark, *rows):
    return spark.createDataFrame(list(rows), "campaign_id long, impressions long")


def _totals(spark, path):
    return sorted(tuple(r) for r in compaction.running_totals(spark, path, KEYS).collect())


def _path():
    return f"{tempfile.mkdtemp(prefix='visitwatch-compaction-')}/t"


def test_a_batch_stopped_in_its_merge_is_repeated_without_doubling(spark, monkeypatch):
    path = _path()
    sink = compaction.compacting_sink(path, KEYS)
    sink(_batch(spark, (1, 10), (2, 5)), 0)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "merge_changes", stop)
        with pytest.raises(InterruptedError):
            sink(_batch(spark, (1, 12)), 1)
    # The batch is complete, so readers see it before it is merged.
    assert _totals(spark, path) == [(1, 12), (2, 5)]
    sink(_batch(spark, (1, 12)), 1)
    # The stream may also repeat a batch that has been merged.
    sink(_batch(spark, (1, 12)), 1)
    sink(_batch(spark, (3, 1)), 2)
    assert _totals(spark, path) == [(1, 12), (2, 5), (3, 1)]
    log = compaction.merge_log(spark, path).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["keys"], r["impressions"]) for r in log] == [(0, 2, 15), (1, 2, 17), (2, 3, 18)]


def test_files_to_read_do_not_grow_with_the_number_of_batches(spark):
    path = _path()
    sink = compaction.compacting_sink(path, KEYS, merge_every=2)
    files = []
    for number in range(6):
        rows = [] if number == 3 else [(1, number)]
        sink(_batch(spark, *rows), number)
        files.append(len(compaction.running_totals(spark, path, KEYS).inputFiles()))
    assert files[1] == files[5] and max(files[4:]) <= max(files[:3])
    assert _totals(spark, path) == [(1, 5)]
