-- Opponents' power rank per (division, season, team); top = 25.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1)
SELECT division, season, team, count(*) AS games,
       count(*) FILTER (WHERE opponent = 'Non-Division') AS outside,
       count(opponent_rpi) AS ranked, avg(opponent_rpi) AS mean_opp_rpi, min(opponent_rpi) AS best_opp_rpi,
       count(*) FILTER (WHERE wins = 1 AND opponent_rpi <= 25) AS wins_vs_top
FROM cur GROUP BY division, season, team
