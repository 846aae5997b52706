-- Placed rows, distinct bets and settled bets per day, feed and game.
WITH feed AS (
    SELECT 'slot' AS game_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
),
settled AS (
    SELECT game_type, bet_id, status IN ('COMPLETED', 'FINALIZED') AS ok FROM (
        SELECT game_type, bet_id, status,
               row_number() OVER (PARTITION BY game_type, bet_id ORDER BY version DESC) AS rn
        FROM feed
    ) WHERE rn = 1
),
placed AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, game_type, game_id, bet_id
    FROM feed WHERE game_type = 'live' OR bet_size > 0
)
SELECT p.day, p.game_type, p.game_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT p.bet_id) AS BIGINT) AS bets,
       CAST(count(DISTINCT p.bet_id) FILTER (WHERE s.ok) AS BIGINT) AS settled
FROM placed p JOIN settled s ON s.game_type = p.game_type AND s.bet_id = p.bet_id
GROUP BY p.day, p.game_type, p.game_id
