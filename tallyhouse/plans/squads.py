"""Jobs that import football squads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import union_tables
from tallyhouse.sources.tables import SQUAD_RESPONSES, read_source
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.warehouse.squads import import_players, split_by_position


def squad_players_import(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Reload the players table from each team's latest valid response."""
    responses = read_source(spark, data_dir, SQUAD_RESPONSES)
    return import_players(responses, root or new_work_path(spark, "squads")).read()


def squad_position_tables(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Import the players, reload the four position tables, and return their union."""
    root = root or new_work_path(spark, "squads")
    players = import_players(read_source(spark, data_dir, SQUAD_RESPONSES), root)
    tables = split_by_position(players.read(), root)
    return union_tables(
        {name: table.read() for name, table in tables.items()}, "table_name"
    )
