-- Per column: rows, nulls and distinct non-null values; repeated rows and re-entered entries.
WITH t AS (SELECT count(*) AS n FROM game_log),
dr AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM game_log)),
re AS (SELECT count(*) AS n FROM (SELECT entry_id FROM (SELECT DISTINCT * FROM game_log) GROUP BY entry_id HAVING count(*) >= 2)),
u AS (UNPIVOT (SELECT * REPLACE (
        CAST(entry_id AS VARCHAR) AS entry_id, CAST(season AS VARCHAR) AS season, CAST(game_date AS VARCHAR) AS game_date,
        CAST(wins AS VARCHAR) AS wins, CAST(seed AS VARCHAR) AS seed, CAST(opponent_seed AS VARCHAR) AS opponent_seed,
        CAST(rpi AS VARCHAR) AS rpi, CAST(opponent_rpi AS VARCHAR) AS opponent_rpi, CAST(team_score AS VARCHAR) AS team_score,
        CAST(opponent_score AS VARCHAR) AS opponent_score, CAST(recorded_at AS VARCHAR) AS recorded_at) FROM game_log)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, (SELECT n FROM t) AS rows, (SELECT n FROM t) - count(*) AS nulls, count(DISTINCT value) AS distinct,
       (SELECT n FROM t) - (SELECT n FROM dr) AS repeated_rows, (SELECT n FROM re) AS reentered
FROM u GROUP BY column_name
