"""Tests for the corpus job CLI."""

import pytest
from pyspark.errors import AnalysisException

from callrank.llm.__main__ import main
from tests.support import read_rows


def test_job_writes_all_rows_and_fails_if_output_exists(spark, sample_dir, tmp_path):
    args = ["token_round_trip", sample_dir, str(tmp_path / "result")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert spark.read.parquet(args[-1]).count() == len(
        read_rows(sample_dir, "documents")
    )
