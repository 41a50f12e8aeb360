-- One current decided row per contest key, picked by the seeded MD5 draw of its entry_id.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC) AS rn FROM game_log) WHERE rn = 1),
k AS (SELECT *, CASE WHEN wins = 1 THEN team ELSE opponent END AS winner,
             ('0x' || substr(md5(concat_ws('|', '42', 'sample', CAST(entry_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 AS draw
      FROM cur WHERE wins IS NOT NULL)
SELECT winner, game_date, season, count(*) AS rows_in_key, arg_min(entry_id, (draw, entry_id)) AS entry_id
FROM k GROUP BY winner, game_date, season
