"""Tests for text file I/O: numbered lines, CSV headers, whole documents and named files."""

import gzip

import pytest
from farelake.operators.frames import local_rows
from farelake.sinks.named_files import write_named_files

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


@pytest.mark.parametrize("suffix", ["", ".gz"])
def test_write_named_files_merges_chunks_in_line_order_and_overwrites(
    spark, tmp_path, suffix
):
    (tmp_path / f"there.txt{suffix}").write_text("earlier")
    rows = [
        ("a=b.txt", 10**9, "last"),
        ("there.txt", 1, "later"),
        ("a=b.txt", 10**6, "é"),
        ("a=b.txt", 2, ""),
    ]
    lines_df = local_rows(spark, [*rows, ("a=b.txt", 1, "z")], LINES_SCHEMA)
    write_named_files(lines_df.repartition(3), str(tmp_path), bool(suffix))
    actual = {
        path.name: (gzip.decompress if suffix else bytes)(path.read_bytes())
        for path in tmp_path.iterdir()
    }
    assert actual == {
        f"a=b.txt{suffix}": "z\n\né\nlast\n".encode(),
        f"there.txt{suffix}": b"later\n",
    }


def test_write_named_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain file name"):
        write_named_files(
            local_rows(spark, [("../out.txt", 1, "x")], LINES_SCHEMA),
            f"{tmp_path}/files",
        )
    assert not (tmp_path / "out.txt").exists()
