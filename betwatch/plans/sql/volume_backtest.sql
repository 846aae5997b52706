-- The raw-row volume rule at every quarter-hour end of the feed's creation span.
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
    SELECT CAST(floor(epoch_us(min(created_at)) / 900000000) AS BIGINT) AS lo,
           CAST(floor(epoch_us(max(created_at)) / 900000000) AS BIGINT) + 1 AS hi
    FROM all_rows
),
placed AS (
    SELECT 'slot' AS game_type, game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT 'live', game_id, casino_id, created_at FROM live_bets
),
per_game AS (
    SELECT game_type, game_id, CAST(floor(epoch_us(created_at) / 900000000) AS BIGINT) AS b, count(*) AS n
    FROM placed p
    WHERE NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = p.casino_id)
    GROUP BY ALL
),
counts AS (
    SELECT * FROM per_game
    UNION ALL SELECT 'all', 'ALL_GAMES', b, sum(n) FROM per_game GROUP BY b
),
grid AS (
    SELECT g.game_type, g.game_id, t.e
    FROM (SELECT DISTINCT game_type, game_id FROM counts) g, span, range(span.lo, span.hi + 1) t(e)
),
cur AS (
    SELECT g.game_type, g.game_id, g.e, coalesce(sum(c.n), 0) AS cur
    FROM grid g LEFT JOIN counts c ON c.game_type = g.game_type AND c.game_id = g.game_id AND c.b = g.e - 1
    GROUP BY ALL
),
base AS (
    SELECT g.game_type, g.game_id, g.e, coalesce(sum(c.n), 0) AS base
    FROM grid g LEFT JOIN counts c
      ON c.game_type = g.game_type AND c.game_id = g.game_id AND c.b BETWEEN g.e - 101 AND g.e - 6
    GROUP BY ALL
)
SELECT make_timestamp(c.e * 900000000) AS tick_end, c.game_type, c.game_id,
       CAST(c.cur AS BIGINT) AS current_bets, CAST(b.base AS BIGINT) AS baseline_bets,
       CASE WHEN b.base > 0 THEN round_even(100.0 * c.cur / (b.base / 96.0), 1) END AS pct_of_baseline,
       (b.base / 96.0 >= 25 AND 100.0 * c.cur / nullif(b.base / 96.0, 0)
            < CASE WHEN c.game_type = 'all' THEN 50 ELSE 25 END) IS TRUE AS breach
FROM cur c JOIN base b ON b.game_type = c.game_type AND b.game_id = c.game_id AND b.e = c.e
WHERE c.cur > 0 OR b.base > 0
