-- Games and wins per unordered pair of names, one row per game.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
g AS (SELECT *, CASE WHEN wins = 1 THEN team ELSE opponent END AS winner FROM cur WHERE wins IS NOT NULL),
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY winner, game_date, season ORDER BY entry_id) AS rn FROM g) WHERE rn = 1)
SELECT least(team, opponent) AS name_a, greatest(team, opponent) AS name_b, count(*) AS games,
       count(*) FILTER (WHERE winner = least(team, opponent)) AS a_wins, min(game_date) AS first_date, max(game_date) AS last_date
FROM one GROUP BY 1, 2
