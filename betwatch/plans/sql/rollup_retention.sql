-- Minute rollup rows still inside the 8-day time to live at as_of 2025-06-09 12:01:00 UTC.
WITH placed AS (
    SELECT 'slot' AS game_type, bet_id, game_id, coalesce(casino_id, '') AS casino_id, created_at
    FROM slot_actions WHERE bet_size > 0
    UNION ALL
    SELECT 'live', bet_id, game_id, coalesce(casino_id, ''), created_at FROM live_bets
),
rollup AS (
    SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute, game_type, game_id, casino_id,
           CAST(count(DISTINCT bet_id) AS BIGINT) AS bets
    FROM placed GROUP BY ALL
)
SELECT minute, game_type, game_id, casino_id, bets, CAST(minute AS DATE) AS day
FROM rollup WHERE minute + INTERVAL 8 DAY > TIMESTAMP '2025-06-09 12:01:00'
