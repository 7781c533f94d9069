"""Stream maintenance of improvement events: late rows, batching and restart."""

from __future__ import annotations

import os

import pytest

from bestknown.operators.cleaning import clean_algorithms
from bestknown.operators.records import improvement_events
from bestknown.sources.sheets import ALGORITHMS_SCHEMA, FEED_SCHEMA
from bestknown.streaming import batch_state, catalogue, improvements
from tests.helpers import raw_table, rows_of


def _stream(spark, folder):
    return spark.readStream.schema(ALGORITHMS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_equals_batch_with_late_rows_and_restart(spark, small_dir, scratch):
    table = spark.read.schema(ALGORITHMS_SCHEMA).parquet(f"{small_dir}/quantum_algorithms.parquet")
    # Arrival in descending row order, so earlier rows keep arriving late.
    pieces = table.orderBy(table.row_id.desc()).collect()
    src = f"{scratch}/src"
    os.makedirs(src)
    chunk = (len(pieces) + 5) // 6
    parts = [pieces[i:i + chunk] for i in range(0, len(pieces), chunk)]

    def add_file(i):
        spark.createDataFrame(parts[i], ALGORITHMS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/stage{i}")
        [name] = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/stage{i}/{name}", f"{src}/part{i:03d}.parquet")

    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(3):
        add_file(i)
    improvements.run_improvement_stream(_stream(spark, src), out, ckpt).awaitTermination()
    for i in range(3, len(parts)):
        add_file(i)
    # Restart from the saved progress; the first files are not read again.
    improvements.run_improvement_stream(_stream(spark, src), out, ckpt).awaitTermination()
    # Replaying a finished stream changes nothing.
    improvements.run_improvement_stream(_stream(spark, src), out, ckpt).awaitTermination()
    # Rows delivered a second time, in a later file, are not counted twice.
    parts.append(pieces[::7])
    add_file(len(parts) - 1)
    improvements.run_improvement_stream(_stream(spark, src), out, ckpt).awaitTermination()

    want = improvement_events(clean_algorithms(table)).select(*improvements.EVENT_COLUMNS)
    assert rows_of(improvements.current_events(spark, out, ckpt)) == rows_of(want)


def _deliver(spark, root, deliveries, first_batch=0):
    """Save each list of made-up deliveries as one committed batch of a live catalogue."""
    state = catalogue.catalogue_state(root)
    os.makedirs(f"{root}/progress/commits", exist_ok=True)
    for i, rows in enumerate(deliveries, first_batch):
        state.save(raw_table(spark, FEED_SCHEMA, rows), i)
        with open(f"{root}/progress/commits/{i}", "w") as f:
            f.write("v1\n{}")


def _put(delivery_id, entry_id, revision, time_class, year="2000", action="put"):
    return dict(delivery_id=delivery_id, entry_id=entry_id, revision=revision, action=action, family_name="sorting", variation="x", year=year, time_class=time_class)


def test_late_corrections_and_withdrawals_change_the_flags(spark, scratch):
    flags = lambda: {r.entry_id: (r.revision, r.is_first, r.is_improvement) for r in catalogue.current_catalogue(spark, scratch).collect()}
    _deliver(spark, scratch, [[_put(1, 10, 1, "5", "1990"), _put(2, 11, 2, "3", "1995")], [_put(3, 12, 1, "4")]])
    assert flags() == {10: (1, True, True), 11: (2, False, True), 12: (1, False, False)}
    # An older revision that comes late changes nothing; a withdrawal makes room for the next record.
    _deliver(spark, scratch, [[_put(4, 11, 1, "1")], [_put(5, 11, 3, None, None, "withdraw"), _put(6, 10, 1, "5", "1990")]], 2)
    assert flags() == {10: (1, True, True), 12: (1, False, True)}


def test_reading_opens_few_folders_and_merges_lose_nothing(spark, scratch, monkeypatch):
    assert all(len(batch_state.summary_folders(n)) <= 15 * 4 for n in range(1, 5000, 7))
    monkeypatch.setattr(batch_state, "MERGE_EVERY", 2)
    _deliver(spark, scratch, [[_put(i, i, 1, str(9 - i))] for i in range(7)])
    assert batch_state.summary_folders(7) == ["level_0/6", "level_1/2", "level_2/0"]
    assert catalogue.current_catalogue(spark, scratch).where("is_improvement").count() == 7
    # A replayed batch overwrites its own summary and the merged ones it completes.
    catalogue.catalogue_state(scratch).save(raw_table(spark, FEED_SCHEMA, [_put(3, 3, 1, "6")]), 3)
    assert catalogue.current_catalogue(spark, scratch).count() == 7


def test_a_missing_batch_is_an_error_also_the_last(spark, scratch):
    _deliver(spark, scratch, [[_put(1, 1, 1, "5")], []])
    assert catalogue.current_catalogue(spark, scratch).count() == 1
    with open(f"{scratch}/progress/commits/2", "w") as f:
        f.write("v1\n{}")
    with pytest.raises(FileNotFoundError):
        catalogue.current_catalogue(spark, scratch)


def test_no_stream_yet(spark, scratch):
    assert catalogue.current_catalogue(spark, scratch).collect() == []
