-- Lifecycle, same-hour profile, previous-day volume and last-hour traffic of every
-- game with a bet, at as_of 2025-06-09 12:01:00 UTC (window [10:59, 11:59)).
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
placed_all AS (
    SELECT 'slot' AS game_type, bet_id, game_id, casino_id, player_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT 'live', bet_id, game_id, casino_id, player_id, created_at FROM live_bets
),
placed AS (
    SELECT * FROM placed_all p WHERE NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = p.casino_id)
),
covered AS (
    SELECT least(7, CAST(floor((epoch(TIMESTAMPTZ '2025-06-09 10:59:00+00') - epoch(min(created_at))) / 86400) AS INTEGER))
           AS covered_days
    FROM placed_all
),
life AS (
    SELECT game_id, min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS first_bet_day,
           CAST(count(DISTINCT bet_id) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-08')
                AS BIGINT) AS bets_yday
    FROM placed WHERE created_at < TIMESTAMPTZ '2025-06-09 12:01:00+00' GROUP BY game_id
),
days AS (SELECT d FROM range(1, 8) t(d)),
per_day AS (
    SELECT p.game_id, d.d AS day_offset, count(DISTINCT p.bet_id) AS day_bets
    FROM placed p JOIN days d
      ON p.created_at >= TIMESTAMPTZ '2025-06-09 10:59:00+00' - to_days(CAST(d.d AS INTEGER))
     AND p.created_at <  TIMESTAMPTZ '2025-06-09 11:59:00+00' - to_days(CAST(d.d AS INTEGER))
    GROUP BY p.game_id, d.d
),
profile AS (
    SELECT game_id, count(*) FILTER (WHERE day_bets >= 5) AS busy_days, round_even(avg(day_bets), 1) AS avg_bets
    FROM per_day, covered c WHERE day_offset <= c.covered_days GROUP BY game_id
),
prev AS (
    SELECT game_id, count(DISTINCT bet_id) AS bets_24h, min(game_type) AS game_type FROM placed
    WHERE created_at >= TIMESTAMPTZ '2025-06-08 10:59:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 10:59:00+00'
    GROUP BY game_id
),
per_feed AS (
    SELECT game_type, game_id, count(*) AS n,
           count(DISTINCT (coalesce(casino_id, ''), coalesce(player_id, ''))) AS p
    FROM placed
    WHERE created_at >= TIMESTAMPTZ '2025-06-09 10:59:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 11:59:00+00'
    GROUP BY game_type, game_id
),
traffic AS (SELECT game_id, sum(n) AS bets_1h, sum(p) AS players_1h FROM per_feed GROUP BY game_id)
SELECT l.game_id,
       CASE WHEN l.first_bet_day >= DATE '2025-06-02' THEN 'new release' ELSE 'established' END AS stage,
       l.bets_yday,
       c.covered_days,
       CAST(coalesce(h.busy_days, 0) AS INTEGER) AS busy_days,
       coalesce(h.avg_bets, 0.0) AS avg_bets,
       CAST(coalesce(p.bets_24h, 0) AS BIGINT) AS bets_24h,
       coalesce(p.game_type, '') AS game_type,
       CAST(coalesce(t.bets_1h, 0) AS BIGINT) AS bets_1h,
       CAST(coalesce(t.players_1h, 0) AS BIGINT) AS players_1h
FROM life l CROSS JOIN covered c
LEFT JOIN profile h ON h.game_id = l.game_id
LEFT JOIN prev p ON p.game_id = l.game_id
LEFT JOIN traffic t ON t.game_id = l.game_id
