"""Tests for reading corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq

from aerotally.llm import tables
from aerotally.llm.tables import DOCUMENTS, read_table


def test_single_file_is_repartitioned_only_if_it_fits_in_one_row_group(
    spark, tmp_path, monkeypatch, capsys
):
    path = tmp_path / "documents.parquet"
    pq.write_table(pa.table({"doc_id": [1, 2], "text": ["a", None]}), path)
    file_size = path.stat().st_size
    for max_bytes, expect_shuffle in (file_size, True), (file_size - 1, False):
        monkeypatch.setattr(tables, "MAX_ROW_GROUP_BYTES", max_bytes)
        docs_df = read_table(spark, str(tmp_path), DOCUMENTS).select("doc_id", "text")
        docs_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == expect_shuffle
        assert dict(docs_df.collect()) == {1: "a", 2: None}
