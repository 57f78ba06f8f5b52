"""The input tables of a data folder, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas

INPUT_SCHEMAS = {
    "raw_votes": schemas.RAW_VOTES,
    "incoming_votes": schemas.RAW_VOTES,
    "vote_files": schemas.VOTE_FILES,
    "vote_archives": schemas.VOTE_ARCHIVES,
    "run_log": schemas.RUN_LOG,
    "section_electorate": schemas.SECTION_ELECTORATE,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )
