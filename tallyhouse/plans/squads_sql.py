"""DuckDB SQL that computes the expected squad job results from the source tables."""


def _absent(field: str) -> str:
    return f"coalesce(json_type(player, '$.{field}'), 'NULL') = 'NULL'"


def _integer_check_sql(field: str, sql_type: str) -> str:
    return f"""({_absent(field)} OR json_type(player, '$.{field}') IN ('BIGINT', 'UBIGINT')
               AND try_cast(player ->> '$.{field}' AS {sql_type}) IS NOT NULL)"""


def _text(field: str, max_length: int) -> str:
    return f"""({_absent(field)} OR json_type(player, '$.{field}') = 'VARCHAR'
               AND length(player ->> '$.{field}') <= {max_length})"""


SQUAD_PLAYERS_IMPORT = f"""
WITH usable AS (
    SELECT * FROM squad_responses
    WHERE CASE WHEN json_valid(payload)
               THEN json_type(payload, '$.response[0].players') = 'ARRAY' END
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY fetched_at DESC, response_id DESC) = 1
), elements AS (
    SELECT team_id, unnest(json_extract(payload, '$.response[0].players[*]')) AS player FROM usable
)
SELECT team_id, try_cast(player ->> '$.id' AS BIGINT) AS player_id, player ->> '$.name' AS name,
       try_cast(player ->> '$.age' AS INT) AS age, player ->> '$.number' AS number,
       player ->> '$.position' AS position, player ->> '$.photo' AS photo
FROM elements
WHERE json_type(player) = 'OBJECT'
  AND {_integer_check_sql("id", "BIGINT")} AND {_integer_check_sql("number", "BIGINT")} AND {_integer_check_sql("age", "INT")}
  AND {_text("name", 100)} AND {_text("position", 100)} AND {_text("photo", 200)}
"""

SQUAD_POSITION_TABLES = f"""
SELECT 'players_' || lower(position) AS table_name, * FROM ({SQUAD_PLAYERS_IMPORT})
WHERE position IN ('Goalkeeper', 'Defender', 'Midfielder', 'Attacker')
"""
