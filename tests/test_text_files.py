"""Text files are read line by line, unchanged."""

from __future__ import annotations

from tidemark.sources.tables import text_scan


def test_lines_keep_their_text(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("one\ttwo \r\n\n  three\rfour　é\nlast".encode())
    found = sorted(r.value for r in text_scan(spark, str(tmp_path)).collect())
    assert found == sorted(["one\ttwo ", "", "  three", "four　é", "last"])
