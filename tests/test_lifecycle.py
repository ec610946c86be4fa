"""Setup and teardown around the rows of each task."""

from __future__ import annotations

import os

import pytest

from tidemark.operators.udfs import map_with_lifecycle


def _logged(folder: str, fail_at: int | None = None):
    """Functions that leave a file for each call, named by the task's partition."""

    def note(event: str, part: int) -> None:
        with open(os.path.join(folder, f"{event}-{part}"), "a") as log:
            log.write(".")

    def setup(part: int) -> int:
        note("setup", part)
        return part

    def work(part: int, rows):
        if fail_at is not None and (rows["id"] == fail_at).any():
            raise ValueError("made up for this test")
        return rows.assign(part=part)

    return setup, work, lambda part: note("teardown", part)


def _calls(folder: str) -> dict[str, int]:
    return {name: os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)}


def test_once_per_task(spark, tmp_path):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")  # several batches in each task
    try:
        rows = map_with_lifecycle(spark.range(0, 100, 1, 3), *_logged(str(tmp_path)), "id long, part long").collect()
    finally:
        spark.conf.set(size, before)
    assert len(rows) == 100 and {r.part for r in rows} == {0, 1, 2}
    assert _calls(str(tmp_path)) == {f"{event}-{part}": 1 for event in ("setup", "teardown") for part in range(3)}


def test_teardown_after_a_failure(spark, tmp_path):
    with pytest.raises(Exception, match="made up for this test"):
        map_with_lifecycle(spark.range(0, 10, 1, 1), *_logged(str(tmp_path), 5), "id long, part long").collect()
    calls = _calls(str(tmp_path))
    assert calls["setup-0"] == calls["teardown-0"] >= 1
