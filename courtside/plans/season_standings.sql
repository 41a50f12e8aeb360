-- Won-lost record and points per (division, season, team) over current rows.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1)
SELECT division, season, team, count(*) AS games,
       count(*) FILTER (WHERE wins = 1) AS wins, count(*) FILTER (WHERE wins = 0) AS losses,
       CASE WHEN count(*) FILTER (WHERE wins IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE wins = 1) / count(*) FILTER (WHERE wins IN (0, 1)) END AS win_pct,
       coalesce(sum(team_score) FILTER (WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL), 0) AS points_for,
       coalesce(sum(opponent_score) FILTER (WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL), 0) AS points_against,
       count(*) FILTER (WHERE team_score IS NOT NULL AND opponent_score IS NOT NULL) AS scored,
       count(round_name) AS bracket_games
FROM cur GROUP BY division, season, team
