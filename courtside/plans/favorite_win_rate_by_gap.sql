-- Better power rank's win rate by rank-gap band of width 5, all games and bracket games.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
g AS (SELECT *, CASE WHEN wins = 1 THEN team ELSE opponent END AS winner FROM cur
      WHERE wins IS NOT NULL AND rpi IS NOT NULL AND opponent_rpi IS NOT NULL AND rpi <> opponent_rpi),
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY winner, game_date, season ORDER BY entry_id) AS rn FROM g) WHERE rn = 1),
b AS (SELECT (abs(rpi - opponent_rpi) - 1) // 5 * 5 + 1 AS bucket,
             (wins = 1 AND rpi < opponent_rpi) OR (wins = 0 AND opponent_rpi < rpi) AS fav, round_name FROM one)
SELECT false AS bracket_only, bucket, count(*) AS games, count(*) FILTER (WHERE fav) AS favorite_wins,
       count(*) FILTER (WHERE fav) / count(*) AS rate FROM b GROUP BY bucket
UNION ALL
SELECT true, bucket, count(*), count(*) FILTER (WHERE fav), count(*) FILTER (WHERE fav) / count(*)
FROM b WHERE round_name IS NOT NULL GROUP BY bucket
