"""Tests that queries run from the CLI return exact results despite repeated shuffle output loss."""

import pytest

from channelmill.llm import duckdb_sql
from channelmill.llm.__main__ import main
from tests.llm.corpora import query_documents
from tests.support import losing_shuffle_output, collect_sorted_rows


@pytest.mark.parametrize("name", ["exact_copies", "repeated_passages"])
def test_query_recovers_from_executor_loss(spark, data_root, tmp_path, name):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "out")
    with losing_shuffle_output(spark):
        main([name, "--data", data_dir, "--out", output_dir])
    expected = query_documents(getattr(duckdb_sql, name.upper()), data_dir)
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == expected
