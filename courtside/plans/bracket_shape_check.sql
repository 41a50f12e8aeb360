-- Per bracket: slot counts n/2..1, ids 1..slots once each, sides only in the first round.
WITH rs AS (SELECT division, season, round_name, count(*) AS slots, count(DISTINCT matchup_id) AS ids,
                   min(matchup_id) AS lo, max(matchup_id) AS hi,
                   count(*) FILTER (WHERE team IS NOT NULL AND opponent IS NOT NULL) AS both_sides,
                   count(*) FILTER (WHERE team IS NOT NULL OR opponent IS NOT NULL) AS any_side
            FROM bracket_matchups GROUP BY ALL),
rn AS (SELECT *, dense_rank() OVER (PARTITION BY division, season ORDER BY slots DESC, round_name) AS round_no FROM rs),
e AS (SELECT division, season, count(*) AS n FROM entrants GROUP BY ALL),
j AS (SELECT rn.*, coalesce(e.n, 0) AS n FROM rn LEFT JOIN e USING (division, season)),
c AS (SELECT division, season, count(*) AS rounds, sum(slots) AS slots, max(n) AS entrants, max(round_no) AS nr,
             bool_and(n >= 2 AND (n & (n - 1)) = 0 AND slots = n / pow(2, round_no)) AS size_ok,
             bool_and(ids = slots AND lo = 1 AND hi = slots) AS ids_ok,
             bool_and(CASE WHEN round_no = 1 THEN both_sides = slots ELSE any_side = 0 END) AS sides_ok
      FROM j GROUP BY ALL),
p AS (SELECT *, CASE WHEN NOT (size_ok AND entrants = pow(2, nr)) THEN 'size' WHEN NOT ids_ok THEN 'ids'
                     WHEN NOT sides_ok THEN 'sides' END AS problem FROM c)
SELECT division, season, rounds, CAST(slots AS BIGINT) AS slots, entrants, problem IS NULL AS ok, problem FROM p
