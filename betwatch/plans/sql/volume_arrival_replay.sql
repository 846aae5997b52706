-- The rollup volume alert at every 5-minute tick of the feed's creation span,
-- counting only bets that had arrived (first synced) by the tick.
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
    SELECT 'slot' AS game_type, bet_id, game_id, casino_id, created_at, synced_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT 'live', bet_id, game_id, casino_id, created_at, synced_at FROM live_bets
),
bets AS (
    SELECT game_type, game_id, bet_id,
           CAST(floor(epoch_us(min(created_at)) / 900000000) AS BIGINT) AS b,
           CAST(ceil(epoch_us(min(synced_at)) / 300000000) AS BIGINT) AS a
    FROM placed p
    WHERE NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = p.casino_id)
    GROUP BY game_type, game_id, bet_id
),
per_game AS (SELECT game_type, game_id, b, a, count(*) AS n FROM bets GROUP BY ALL),
counts AS (
    SELECT * FROM per_game
    UNION ALL SELECT 'all', 'ALL_GAMES', b, a, sum(n) FROM per_game GROUP BY b, a
),
ticks AS (
    SELECT g.game_type, g.game_id, t.k, CAST(floor((t.k * 300 - 120) / 900) AS BIGINT) AS e
    FROM (SELECT DISTINCT game_type, game_id FROM counts) g, span, range(span.k0, span.k1 + 1) t(k)
),
cur AS (
    SELECT x.game_type, x.game_id, x.k, coalesce(sum(c.n), 0) AS cur
    FROM ticks x LEFT JOIN counts c
      ON c.game_type = x.game_type AND c.game_id = x.game_id AND c.b = x.e - 1 AND c.a <= x.k
    GROUP BY ALL
),
base AS (
    SELECT x.game_type, x.game_id, x.k, coalesce(sum(c.n), 0) AS base
    FROM ticks x LEFT JOIN counts c
      ON c.game_type = x.game_type AND c.game_id = x.game_id AND c.b BETWEEN x.e - 101 AND x.e - 6 AND c.a <= x.k
    GROUP BY ALL
)
SELECT make_timestamp(c.k * 300000000) AS tick, c.game_id,
       CASE WHEN c.game_type = 'all' THEN 'All games (platform total)' ELSE coalesce(n.name, c.game_id) END AS game_name,
       c.game_type,
       CASE WHEN c.game_type = 'all' THEN '50' ELSE '25' END AS threshold_pct,
       round_even(100.0 * c.cur / (b.base / 96.0), 1) AS pct_of_baseline
FROM cur c JOIN base b ON b.game_type = c.game_type AND b.game_id = c.game_id AND b.k = c.k
LEFT JOIN game_names n ON n.game_id = c.game_id
WHERE b.base / 96.0 >= 25
  AND 100.0 * c.cur / (b.base / 96.0) < CASE WHEN c.game_type = 'all' THEN 50 ELSE 25 END
