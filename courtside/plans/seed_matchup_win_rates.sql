-- Better-seed win rate per seed pairing, one row per bracket game (smallest entry_id per key).
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
g AS (SELECT *, CASE WHEN wins = 1 THEN team ELSE opponent END AS winner FROM cur
      WHERE round_name IS NOT NULL AND wins IS NOT NULL AND seed IS NOT NULL AND opponent_seed IS NOT NULL),
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY winner, game_date, season ORDER BY entry_id) AS rn FROM g) WHERE rn = 1),
s AS (SELECT *, CASE WHEN wins = 1 THEN seed ELSE opponent_seed END AS winner_seed,
                CASE WHEN wins = 1 THEN opponent_seed ELSE seed END AS loser_seed FROM one)
SELECT least(seed, opponent_seed) AS low_seed, greatest(seed, opponent_seed) AS high_seed, count(*) AS games,
       count(*) FILTER (WHERE winner_seed < loser_seed) AS low_wins,
       count(*) FILTER (WHERE winner_seed < loser_seed) / count(*) AS low_win_rate
FROM s WHERE seed <> opponent_seed GROUP BY 1, 2
