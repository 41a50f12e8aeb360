-- Per entrant: bracket games won and played, and the round of its latest bracket day.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
g AS (SELECT *, CASE WHEN wins = 1 THEN team ELSE opponent END AS winner FROM cur
      WHERE round_name IS NOT NULL AND wins IS NOT NULL),
m AS (SELECT e.division, e.season, e.team, g.game_date, g.round_name, g.winner
      FROM entrants e JOIN g ON g.division = e.division AND g.season = e.season AND (g.team = e.team OR g.opponent = e.team)),
a AS (SELECT division, season, team, count(DISTINCT game_date) FILTER (WHERE winner = team) AS won,
             count(DISTINCT game_date) AS played, max(game_date) AS last_day FROM m GROUP BY 1, 2, 3),
r AS (SELECT m.division, m.season, m.team, min(m.round_name) AS last_round FROM m JOIN a USING (division, season, team)
      WHERE m.game_date = a.last_day GROUP BY 1, 2, 3)
SELECT e.division, e.season, e.team, e.seed, coalesce(a.won, 0) AS won, coalesce(a.played, 0) AS played, r.last_round
FROM entrants e LEFT JOIN a USING (division, season, team) LEFT JOIN r USING (division, season, team)
