-- Distinct placed bets per minute, feed, game and casino; test casinos kept.
WITH placed AS (
    SELECT 'slot' AS game_type, bet_id, game_id, coalesce(casino_id, '') AS casino_id, created_at
    FROM slot_actions WHERE bet_size > 0
    UNION ALL
    SELECT 'live', bet_id, game_id, coalesce(casino_id, ''), created_at FROM live_bets
)
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute, game_type, game_id, casino_id,
       CAST(count(DISTINCT bet_id) AS BIGINT) AS bets,
       CAST(date_trunc('minute', created_at AT TIME ZONE 'UTC') AS DATE) AS day
FROM placed GROUP BY ALL
