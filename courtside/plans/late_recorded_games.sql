-- Distinct rows recorded more than 7 days after the start of the game day.
WITH d AS (SELECT DISTINCT * FROM game_log),
f AS (SELECT entry_id, min(recorded_at) AS first_at FROM d GROUP BY entry_id)
SELECT d.entry_id, d.recorded_at, d.season, d.game_date,
       CAST(date_diff('day', d.game_date, CAST(d.recorded_at AS DATE)) AS INTEGER) AS lag_days,
       d.recorded_at > f.first_at AS corrected
FROM d JOIN f USING (entry_id)
WHERE d.recorded_at > CAST(d.game_date AS TIMESTAMP) + INTERVAL 7 DAY
