"""Load the players table and split it into one table per playing position."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.operators.incremental import split_into_tables
from tallyhouse.session import run_in_parallel, setting_unless_chosen
from tallyhouse.sources.squads import PLAYER_COLUMNS, get_latest_squads
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tsv import read_tsv, write_tsv
from tallyhouse.sources.workspace import materialize

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Attacker")

# JSON objects may contain duplicate keys, in which case the last value is used.
_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def import_players(responses_df: DataFrame, root: str) -> StoredTable:
    """Overwrite the ``players`` table with each team's latest squad, staged as TSV files.

    The files remain in ``staging`` for other systems to bulk-load. Invalid responses and rejected
    players are written to the ``rejects`` table with the rejection reason.
    """
    spark = responses_df.sparkSession
    with setting_unless_chosen(spark, _ALLOW_DUPLICATE_KEYS, "true"):
        squads_df = materialize(get_latest_squads(responses_df), "squad-elements")
    players_table = StoredTable(spark, f"{root}/players")

    def load_players() -> None:
        valid_df = squads_df.where("reason IS NULL").select(*PLAYER_COLUMNS)
        staging_path = f"{root}/staging/players-{uuid.uuid4().hex}"
        write_tsv(valid_df, staging_path)
        players_table.overwrite(read_tsv(spark, staging_path, valid_df.schema))

    def write_rejects() -> None:
        rejects_df = squads_df.where("reason IS NOT NULL")
        output_df = rejects_df.select(
            "team_id", "response_id", "rejected_text", "reason"
        )
        StoredTable(spark, f"{root}/rejects").overwrite(output_df)

    run_in_parallel(spark, lambda step: step(), [load_players, write_rejects])
    return players_table


def split_by_position(players_df: DataFrame, root: str) -> dict[str, StoredTable]:
    """Overwrite the four ``players_<position>`` tables, matching position names exactly."""
    table_names = {position: f"players_{position.lower()}" for position in POSITIONS}
    cases = [
        when(col("position") == position, name)
        for position, name in table_names.items()
    ]
    routed_df = players_df.withColumn("table_name", coalesce(*cases))
    return split_into_tables(
        routed_df, "table_name", root, always=list(table_names.values())
    )
