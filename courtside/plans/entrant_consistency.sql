-- Disagreements between first-round slots, entrants and logged bracket games.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
rs AS (SELECT division, season, round_name, count(*) AS n FROM bracket_matchups GROUP BY ALL),
r1 AS (SELECT division, season, round_name FROM (SELECT *, row_number() OVER (PARTITION BY division, season ORDER BY n DESC, round_name) AS k FROM rs) WHERE k = 1),
sides AS (SELECT b.division, b.season, b.matchup_id, s.team FROM bracket_matchups b JOIN r1 USING (division, season, round_name),
          LATERAL (SELECT unnest([b.team, b.opponent]) AS team) s WHERE s.team IS NOT NULL),
cnt AS (SELECT division, season, team, count(DISTINCT matchup_id) AS n FROM sides GROUP BY ALL),
ent AS (SELECT DISTINCT division, season, team, seed, rpi FROM entrants),
games AS (SELECT division, season, team, seed AS g_seed, rpi AS g_rpi FROM cur WHERE round_name IS NOT NULL)
SELECT c.division, c.season, c.team, 'not_entrant' AS issue, 1 AS rows FROM cnt c ANTI JOIN ent e USING (division, season, team)
UNION ALL SELECT e.division, e.season, e.team, 'missing', 1 FROM ent e ANTI JOIN cnt c USING (division, season, team)
UNION ALL SELECT e.division, e.season, e.team, 'twice', 1 FROM ent e JOIN cnt c USING (division, season, team) WHERE c.n >= 2
UNION ALL SELECT e.division, e.season, e.team, 'seed_mismatch', count(*) FROM ent e JOIN games g USING (division, season, team)
          WHERE g.g_seed IS NOT NULL AND g.g_seed <> e.seed GROUP BY ALL
UNION ALL SELECT e.division, e.season, e.team, 'rpi_mismatch', count(*) FROM ent e JOIN games g USING (division, season, team)
          WHERE g.g_rpi IS NOT NULL AND g.g_rpi <> e.rpi GROUP BY ALL
