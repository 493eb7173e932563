"""Extract players from stored football API responses.

Payloads are parsed as VARIANT, which preserves the JSON type of every value. ``from_json`` would
silently coerce a numeric name to a string and null out an entire squad for one invalid player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

PLAYER_COLUMNS = ("team_id", "player_id", "name", "age", "number", "position", "photo")

# Player JSON field constraints: the target type for integers and the maximum length for strings.
INTEGER_FIELDS = {"id": "bigint", "age": "int", "number": "bigint"}
TEXT_FIELDS = {"name": 100, "position": 100, "photo": 200}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract ``response[0].players`` into ``players``, or set a rejection ``reason``."""
    # The parser ignores content after the first JSON value. Wrap the payload and its checksum in
    # an array: the checksum is the second element only if the payload is exactly one value.
    wrapped_sql = "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    players_sql = "variant_get(enclosed, '$[0].response[0].players')"
    reason_sql = f"""
        CASE WHEN NOT (try_variant_get(enclosed, '$[1]', 'bigint') <=> xxhash64(payload))
               THEN 'payload is not valid JSON'
             WHEN try_cast({players_sql} AS array<variant>) IS NULL
               THEN 'no array at response[0].players' END"""
    return (
        responses.withColumn("enclosed", expr(wrapped_sql))
        .withColumn("reason", expr(reason_sql))
        .withColumn(
            "players", expr(f"if(reason IS NULL, {players_sql}::array<variant>, NULL)")
        )
        .drop("enclosed")
    )


def get_latest_squads(responses: DataFrame) -> DataFrame:
    """Return one row per element of each team's latest valid squad, and one per invalid response.

    Valid players have ``PLAYER_COLUMNS`` and a null ``reason``. All other rows have a ``reason``,
    with the invalid element or payload in ``rejected_text``.
    """
    # Each invalid response forms its own group, so one pass yields both valid and invalid rows.
    columns_sql = (
        "response_id, players, reason AS fault, nvl2(reason, payload, NULL) AS payload"
    )
    latest = (
        parse_responses(responses)
        .groupBy("team_id", expr("nvl2(reason, response_id, NULL)"))
        .agg(
            expr(
                f"max_by(struct({columns_sql}), struct(fetched_at, response_id)) AS squad"
            )
        )
        .select("team_id", "squad.*")
    )
    fields = (*INTEGER_FIELDS, *TEXT_FIELDS)
    field_checks_sql = " ".join(
        f"WHEN {name} IS NULL AND schema_of_variant(raw_{name}) != 'VOID' THEN 'bad {name}'"
        for name in fields
    )
    return (
        latest.selectExpr("*", "posexplode_outer(players) AS (place, element)")
        .where("place IS NOT NULL OR fault IS NOT NULL")
        .selectExpr(
            "*", *(f"variant_get(element, '$.{name}') AS raw_{name}" for name in fields)
        )
        .selectExpr("*", *map(_valid_field_or_null, fields))
        .selectExpr(
            "*",
            f"""CASE WHEN fault IS NOT NULL THEN fault
                     WHEN try_cast(element AS map<string, variant>) IS NULL THEN 'not an object'
                     {field_checks_sql} END AS reason""",
        )
        .selectExpr(
            "team_id",
            "id AS player_id",
            "name",
            "age",
            "string(number) AS number",
            "position",
            "photo",
            "response_id",
            "reason",
            "nvl2(reason, nvl2(fault, payload, to_json(element)), NULL) AS rejected_text",
        )
    )


def _valid_field_or_null(name: str) -> str:
    raw = f"raw_{name}"
    if name in INTEGER_FIELDS:
        is_valid = f"schema_of_variant({raw}) = 'BIGINT'"
        value = f"try_cast({raw} AS {INTEGER_FIELDS[name]})"
    else:
        value = f"{raw}::string"
        is_valid = f"schema_of_variant({raw}) = 'STRING' AND length({value}) <= {TEXT_FIELDS[name]}"
    return f"if({is_valid}, {value}, NULL) AS {name}"
