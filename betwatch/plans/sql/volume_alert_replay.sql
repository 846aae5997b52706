-- The rollup volume alert every 5 minutes over the feed's creation span, with a
-- one-hour pending time: one row per run of breaching ticks that fired.
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
all_rows AS (
    SELECT created_at FROM slot_actions UNION ALL SELECT created_at FROM live_bets
),
span AS (
    SELECT CAST(floor(epoch_us(min(created_at)) / 300000000) AS BIGINT) AS k0,
           CAST(floor(epoch_us(max(created_at)) / 300000000) AS BIGINT) AS k1
    FROM all_rows
),
placed AS (
    SELECT 'slot' AS game_type, bet_id, game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT 'live', bet_id, game_id, casino_id, created_at FROM live_bets
),
per_game AS (
    SELECT game_type, game_id, CAST(floor(epoch_us(created_at) / 900000000) AS BIGINT) AS b,
           count(DISTINCT bet_id) AS n
    FROM placed p
    WHERE NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = p.casino_id)
    GROUP BY ALL
),
counts AS (
    SELECT * FROM per_game
    UNION ALL SELECT 'all', 'ALL_GAMES', b, sum(n) FROM per_game GROUP BY b
),
ticks AS (
    SELECT g.game_type, g.game_id, t.k, CAST(floor((t.k * 300 - 120) / 900) AS BIGINT) AS e
    FROM (SELECT DISTINCT game_type, game_id FROM counts) g, span, range(span.k0, span.k1 + 1) t(k)
),
cur AS (
    SELECT x.game_type, x.game_id, x.k, coalesce(sum(c.n), 0) AS cur
    FROM ticks x LEFT JOIN counts c ON c.game_type = x.game_type AND c.game_id = x.game_id AND c.b = x.e - 1
    GROUP BY ALL
),
base AS (
    SELECT x.game_type, x.game_id, x.k, coalesce(sum(c.n), 0) AS base
    FROM ticks x LEFT JOIN counts c
      ON c.game_type = x.game_type AND c.game_id = x.game_id AND c.b BETWEEN x.e - 101 AND x.e - 6
    GROUP BY ALL
),
hits AS (
    SELECT c.game_type, c.game_id, c.k, round_even(100.0 * c.cur / (b.base / 96.0), 1) AS pct
    FROM cur c JOIN base b ON b.game_type = c.game_type AND b.game_id = c.game_id AND b.k = c.k
    WHERE b.base / 96.0 >= 25
      AND 100.0 * c.cur / (b.base / 96.0) < CASE WHEN c.game_type = 'all' THEN 50 ELSE 25 END
),
runs AS (
    SELECT game_type, game_id, k, pct,
           k - row_number() OVER (PARTITION BY game_type, game_id ORDER BY k) AS run
    FROM hits
),
grouped AS (
    SELECT game_type, game_id, min(k) AS k_first, max(k) AS k_last, min(pct) AS min_pct
    FROM runs GROUP BY game_type, game_id, run
)
SELECT game_type, game_id, make_timestamp(k_first * 300000000) AS first_breach,
       make_timestamp((k_first + 12) * 300000000) AS fired_at,
       CASE WHEN k_last < (SELECT k1 FROM span) THEN make_timestamp((k_last + 1) * 300000000) END AS resolved_at,
       min_pct
FROM grouped
WHERE k_last - k_first >= 12
