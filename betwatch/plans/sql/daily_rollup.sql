-- Bets and settled EUR per day, feed, game, test flag and promo flag, by newest version.
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
feed AS (
    SELECT 'slot' AS game_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY game_type, bet_id ORDER BY version DESC) AS rn FROM feed
    ) WHERE rn = 1 AND (game_type = 'live' OR bet_size > 0)
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, game_type, game_id,
       EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = l.casino_id) AS is_test,
       (free_spins IS NOT NULL AND free_spins NOT IN ('', '0')) AS is_promo,
       CAST(count(*) AS BIGINT) AS bets,
       coalesce(sum(coalesce(bet_eur, 0)) FILTER (WHERE status IN ('COMPLETED', 'FINALIZED')), 0) AS bet_eur,
       coalesce(sum(coalesce(win_eur, 0)) FILTER (WHERE status IN ('COMPLETED', 'FINALIZED')), 0) AS win_eur
FROM latest l GROUP BY ALL
