-- Current row per entry with its contest key (winner, game_date, season) and key size.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
k AS (SELECT *, CASE WHEN wins = 1 THEN team WHEN wins = 0 THEN opponent END AS winner FROM cur)
SELECT entry_id, winner, game_date, season,
       CASE WHEN winner IS NOT NULL THEN count(*) OVER (PARTITION BY winner, game_date, season) END AS key_rows
FROM k
