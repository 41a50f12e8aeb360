-- Win rate and mean scoring margin by site (null its own group) per division.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1)
SELECT division, site, count(*) AS rows, count(wins) AS decided, avg(wins) AS win_rate,
       count(*) FILTER (WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL) AS scored,
       avg(team_score - opponent_score) FILTER (WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL) AS mean_margin
FROM cur GROUP BY division, site
