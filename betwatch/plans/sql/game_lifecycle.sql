-- First bet day, yesterday's bets and stage per game at as_of 2025-06-09 12:01:00 UTC.
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
bets AS (
    SELECT bet_id, game_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT bet_id, game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
          UNION ALL SELECT bet_id, game_id, casino_id, created_at FROM live_bets) f
    WHERE created_at < TIMESTAMPTZ '2025-06-09 12:01:00+00'
      AND NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = f.casino_id)
)
SELECT game_id, min(day) AS first_bet_day,
       CAST(count(DISTINCT bet_id) FILTER (WHERE day = DATE '2025-06-08') AS BIGINT) AS bets_yday,
       CASE WHEN min(day) >= DATE '2025-06-02' THEN 'new release' ELSE 'established' END AS stage
FROM bets GROUP BY game_id
