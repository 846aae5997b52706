-- Bet rows and players per game in [10:59, 11:59) on 2025-06-09 (as_of 12:01:00 UTC).
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
rows AS (
    SELECT 'slot' AS feed, game_id, casino_id, player_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT 'live', game_id, casino_id, player_id, created_at FROM live_bets
),
per_feed AS (
    SELECT feed, game_id, count(*) AS n,
           count(DISTINCT (coalesce(casino_id, ''), coalesce(player_id, ''))) AS p
    FROM rows r
    WHERE created_at >= TIMESTAMPTZ '2025-06-09 10:59:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 11:59:00+00'
      AND NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = r.casino_id)
    GROUP BY feed, game_id
)
SELECT game_id, CAST(sum(n) AS BIGINT) AS bets_1h, CAST(sum(p) AS BIGINT) AS players_1h FROM per_feed GROUP BY game_id
