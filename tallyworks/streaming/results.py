"""Streaming results: the national scoreboard, municipal leaders and vote swing between rounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.ballots import (
    leading_ballot_number,
    is_candidate_number,
    office_name,
)
from tallyworks.marts.results import (
    CANDIDATE_KEY,
    MUNICIPAL_CONTEST_KEY,
    with_national_standings,
)
from tallyworks.marts.staging import (
    filter_section_rows,
    filter_presidential,
    stage_votes,
    sum_votes,
    filter_valid_votes,
)
from tallyworks.storage.folders import VersionedTable
from tallyworks.streaming.change_log import commit_batch
from tallyworks.streaming.differences import compute_match_deltas, compute_vote_deltas
from tallyworks.streaming.job import StreamJob, UpsertJob, replay_table


class ScoreboardStream(StreamJob):
    """Sums incoming presidential votes and publishes the ranked scoreboard after each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._boards = VersionedTable(
            spark,
            f"{folder}/scoreboard",
            """
            turno int, ranking_nacional bigint, numero_candidato int, nome_candidato string,
            tipo_voto string, total_votos bigint, percentual_nacional double
            """,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        votes_df = filter_presidential(stage_votes(stream))
        totals_df = sum_votes(votes_df, "turno", *CANDIDATE_KEY, name="total_votos")
        return totals_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self._boards.latest()

    def _publish(self, totals_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._boards, with_national_standings(totals_df), batch_id)


class MunicipalLeaderStream(UpsertJob):
    """Maintains vote totals per municipal contest, using only the latest version of each tally.

    Each batch upserts the changed totals of the affected contests. The leader of a contest is the
    ballot number with the highest stored total.
    """

    schema = """
        turno int, codigo_municipio bigint, nome_cargo string, numero_candidato int, votos bigint
    """
    keys = (*MUNICIPAL_CONTEST_KEY, "numero_candidato")
    has_large_state = True

    def rows(self, stream: DataFrame) -> DataFrame:
        deltas_df = compute_vote_deltas(stream).withColumn(
            "nome_cargo", office_name("codigo_cargo")
        )
        return deltas_df.groupBy(*self.keys).agg(F.sum("votos").alias("votos"))

    def result(self) -> DataFrame:
        leaders_df = (
            super()
            .result()
            .filter("votos > 0")
            .groupBy(*MUNICIPAL_CONTEST_KEY)
            .agg(
                leading_ballot_number("numero_candidato", "votos").alias(
                    "numero_candidato"
                ),
                F.max("votos").alias("votos_lider"),
                F.sum("votos").alias("total_votos"),
            )
        )
        return leaders_df.withColumn(
            "vencedor", is_candidate_number("numero_candidato")
        )


class MatchedSwingStream(UpsertJob):
    """Compares each candidate's votes between rounds, in sections that have data for both.

    Votes are aggregated per section instead of joined row by row, so duplicates cause no fan-out.
    """

    schema = """
        uf string, numero_candidato int, matched_sections bigint,
        votos_1 bigint, votos_2 bigint, growth double
    """
    keys = ("uf", "numero_candidato")
    has_large_state = True

    def rows(self, stream: DataFrame) -> DataFrame:
        deltas_df = compute_match_deltas(
            filter_section_rows(
                filter_valid_votes(filter_presidential(stage_votes(stream)))
            )
        )
        sum_exprs = (
            F.sum(column).alias(column) for column in deltas_df.drop(*self.keys).columns
        )
        growth = F.sum("votos_2") / F.sum("votos_1")
        return deltas_df.groupBy(*self.keys).agg(*sum_exprs, growth.alias("growth"))


def stream_national_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw votes and return the final national presidential scoreboard."""
    return ScoreboardStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "raw_votes")
    )


def stream_municipal_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw votes and their corrections, and return each municipal contest's leader."""
    votes_df = replay_table(spark, data_dir, "raw_votes").union(
        replay_table(spark, data_dir, "incoming_votes")
    )
    return MunicipalLeaderStream.scratch(spark).catch_up(votes_df)


def stream_matched_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw votes and return the swing between rounds in matched sections."""
    return MatchedSwingStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "raw_votes")
    )
