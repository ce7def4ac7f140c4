"""Tests for compression of uploads in the bronze layer."""

from __future__ import annotations

import gzip

from sidewatch import schemas
from sidewatch.sources.bronze import append_uploads, read_bronze_table
from tests.support import assert_rows_equal, make_df


def test_uploads_are_compressed_and_preserve_raw_lines(spark, tmp_path):
    # Synthetic input; the second line is intentionally malformed.
    lines = ['{"drug_id": 1}', "{broken"]
    uploads = make_df(
        spark,
        schemas.UPLOAD_LINE,
        [{"folder": "drugs", "line_text": line} for line in lines],
    )
    append_uploads(uploads, str(tmp_path), ["drugs"])
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("part-*")
    )
    assert sorted(decompressed.decode().splitlines()) == lines
    assert_rows_equal(
        read_bronze_table(spark, str(tmp_path), "drugs").select("drug_id"),
        [(1,), (None,)],
    )
