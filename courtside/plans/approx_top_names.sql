-- Names with at least 1% of all name occurrences (two per row), counted exactly.
WITH o AS (SELECT team AS name FROM game_log UNION ALL SELECT opponent FROM game_log),
n AS (SELECT count(*) AS total FROM o)
SELECT name, count(*) AS estimate, (SELECT total FROM n) AS total FROM o GROUP BY name
HAVING count(*) >= 0.01 * (SELECT total FROM n)
