"""Check the exact (non-approximate) corpus jobs against their reference SQL."""

import duckdb
import pytest

from tallyworks.llm import statements
from tallyworks.llm.line_quality import quality_verdicts
from tallyworks.llm.near_duplicates import near_duplicate_groups
from tallyworks.llm.substrings import repeated_passage_report
from tests.compare import assert_rows_equal

STATEMENTS_BY_OPERATOR = {
    quality_verdicts: statements.QUALITY_VERDICTS_SQL,
    near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    repeated_passage_report: statements.REPEATED_PASSAGE_REPORT_SQL,
}


@pytest.mark.parametrize("folder", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize("job", STATEMENTS_BY_OPERATOR)
def test_job_matches_reference_sql(request, spark, job, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = job(spark, data_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(STATEMENTS_BY_OPERATOR[job])
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
