"""Test the physical plan properties that determine how jobs scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyworks import workspace
from tallyworks.analytics import geography, parties, races
from tallyworks.estimates import sketches
from tallyworks.marts import reports
from tallyworks.marts.fact import build_fact, fact_build, with_updated_at
from tallyworks.marts.staging import read_staged, stage_votes
from tallyworks.monitoring import runs
from tallyworks.operators import ranking
from tallyworks.plans.rebuild import MARTS, write_marts
from tallyworks.quality import files, names, rows, sections
from tallyworks.quality.checks import check_raw_votes
from tallyworks.sources.tables import read_input
from tallyworks.storage.raw_table import repartition_for_write
from tests.compare import assert_matches_statement


def get_formatted_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    plan = get_formatted_plan(reports.national_top10(spark, small_data), capsys)
    (pushed_filters,), (read_schema,) = (
        re.findall(f"{field}: .*", plan) for field in ("Filters", "ReadSchema")
    )
    for predicate in (
        "EqualTo(cd_cargo,1)",
        "EqualTo(nr_turno,2)",
        "GreaterThan(qt_votos,0)",
    ):
        assert predicate in pushed_filters
    assert "nu_secao" not in read_schema and "created_at" not in read_schema


def test_fact_build_uses_one_shuffle_and_one_window(spark, small_data, capsys):
    plan = get_formatted_plan(build_fact(read_staged(spark, small_data)), capsys)
    assert [
        count_plan_operators(operator, plan)
        for operator in ("Scan", "Exchange", "Sort", "Window")
    ] == [1] * 4


@pytest.mark.parametrize("small_group_rows", [20, 50_000])
@pytest.mark.parametrize("job", ["fact", "checks"])
def test_raw_votes_are_scanned_at_most_twice(
    spark, odd_data, monkeypatch, job, small_group_rows
):
    """Count scan output rows across all Spark jobs, with and without splitting large contests."""
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", small_group_rows)
    raw_df = read_input(spark, odd_data, "raw_votes")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    result_df = (
        build_fact(stage_votes(instrumented_df))
        if job == "fact"
        else check_raw_votes(instrumented_df).results
    )
    result_df.collect()
    assert rows_read.value <= 2 * raw_df.count()


def test_marts_share_one_fact_table_scan(spark, odd_data, warehouse):
    fact_df = with_updated_at(read_staged(spark, odd_data))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    write_marts(warehouse, fact_df.mapInArrow(count_rows, fact_df.schema), MARTS)
    assert rows_read.value == fact_df.count()
    for mart in MARTS:
        mart_df = warehouse.read(mart)
        assert_matches_statement(
            mart_df, f"{mart.name}_results", odd_data, ["updated_at"]
        )


def test_append_writes_one_file_per_small_partition(spark, small_data, warehouse):
    shuffled_df = read_input(spark, small_data, "raw_votes").repartition(4)
    warehouse.raw.append(workspace.materialize(shuffled_df), "mixed")
    partition_dirs = [
        path.rpartition("/")[0] for path in warehouse.raw.read().inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


def test_large_partition_is_written_by_multiple_tasks(spark, small_data, configure):
    partition_values = {"nr_turno": lit(1), "sg_uf": lit("BA")}
    raw_df = read_input(spark, small_data, "raw_votes").withColumns(partition_values)
    shuffled_df = workspace.materialize(raw_df.repartition(4))
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    assert (
        len(
            workspace.materialize_as_parquet(
                repartition_for_write(shuffled_df), "slice"
            ).inputFiles()
        )
        >= 4
    )


def test_staging_filter_is_pushed_below_repartition(spark, small_data, capsys):
    raw_df = repartition_for_write(read_input(spark, small_data, "raw_votes"))
    assert re.search(
        r"PushedFilters: .*In\(cd_cargo",
        get_formatted_plan(stage_votes(raw_df), capsys),
    )


def test_round_filter_prunes_fact_table_partitions(spark, small_data, capsys):
    plan = get_formatted_plan(fact_build(spark, small_data).filter("turno = 2"), capsys)
    assert re.search(r"PartitionFilters: .*turno#\d+ = 2", plan)


def test_records_are_parsed_once_in_the_jvm(spark, small_data, capsys):
    files_df = spark.read.parquet(f"{small_data}/vote_files.parquet")
    plan = get_formatted_plan(files.get_rejected_records(files_df), capsys)
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("split(CASE WHEN NOT Contains(record_text") == 1


def test_only_large_file_blocks_are_shuffled(spark, small_data, capsys):
    files_df = spark.read.parquet(f"{small_data}/vote_files.parquet")
    plan_tree = get_formatted_plan(
        files.get_rejected_records(files_df), capsys
    ).partition("\n\n")[0]
    parser_plan, branches = plan_tree.split("Union")
    small_files_plan, large_files_plan, _ = branches.split("Scan")
    assert (
        "Exchange" not in parser_plan + small_files_plan
        and large_files_plan.count("Exchange") == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data, capsys):
    plan = get_formatted_plan(
        geography.candidate_strongholds(spark, small_data), capsys
    )
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        geography.blank_void_rates,
        geography.candidate_strongholds,
        geography.results_rollup,
        names.municipality_code_repair,
        parties.ticket_correlation,
        races.count_progress,
        races.leader_history,
        rows.raw_column_profile,
        runs.run_resume_points,
        sections.missing_sections,
        sketches.approx_candidate_coverage,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_data, capsys, job
):
    plan = get_formatted_plan(job(spark, small_data), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_scratch_paths_use_configured_shared_folder(spark, configure):
    workspace.get_shared_folder(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({workspace.SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
    assert workspace.make_unique_path(spark, "x").startswith(
        "hdfs:///scratch/tallyworks/x-"
    )


def test_missing_shared_folder_raises_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(mock_spark)
