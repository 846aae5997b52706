-- Distinct bets per game in [06-08 10:59, 06-09 10:59) (as_of 2025-06-09 12:01:00 UTC).
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
rows AS (
    SELECT 'slot' AS game_type, bet_id, game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT 'live', bet_id, game_id, casino_id, created_at FROM live_bets
)
SELECT game_id, CAST(count(DISTINCT bet_id) AS BIGINT) AS bets_24h, min(game_type) AS game_type
FROM rows r
WHERE created_at >= TIMESTAMPTZ '2025-06-08 10:59:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 10:59:00+00'
  AND NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = r.casino_id)
GROUP BY game_id
