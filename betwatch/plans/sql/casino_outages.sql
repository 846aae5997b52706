-- Casinos whose bets over all games stayed below a quarter of their previous day's average
-- for an hour, looked at every 5 minutes of the busy period.
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND is_test AND NOT is_deleted
),
feed AS (
    SELECT 'slot' AS feed, bet_id, created_at, coalesce(casino_id, '') AS casino_id, bet_size > 0 AS placed
    FROM peak_slot_actions
    UNION ALL
    SELECT 'live', bet_id, created_at, coalesce(casino_id, ''), true FROM peak_live_bets
),
bets AS (
    SELECT DISTINCT casino_id, feed, bet_id, epoch_us(created_at) // 900000000 AS q
    FROM feed WHERE placed AND casino_id NOT IN (SELECT casino_id FROM test_casinos)
),
quarters AS (SELECT casino_id, q, count(*) AS n FROM bets GROUP BY ALL),
span AS (
    SELECT epoch_us(min(created_at)) // 300000000 * 300 AS t0, epoch_us(max(created_at)) AS t1 FROM feed
),
ticks AS (
    SELECT t.s, (t.s - 120) // 900 AS e FROM span, range(span.t0, span.t1 // 1000000 + 1, 300) t(s)
    WHERE t.s * 1000000 < span.t1
),
counts AS (
    SELECT x.s, c.casino_id,
           coalesce(sum(c.n) FILTER (WHERE c.q = x.e - 1), 0) AS cur,
           coalesce(sum(c.n) FILTER (WHERE c.q BETWEEN x.e - 101 AND x.e - 6), 0) AS base
    FROM ticks x JOIN quarters c ON c.q BETWEEN x.e - 101 AND x.e - 1 GROUP BY ALL
),
hits AS (
    SELECT s, casino_id, 100.0 * cur / (base / 96.0) AS pct FROM counts
    WHERE base >= 25 * 96 AND 100 * 96 * cur < 25 * base
),
runs AS (
    SELECT *, s - 300 * row_number() OVER (PARTITION BY casino_id ORDER BY s) AS run FROM hits
),
grouped AS (
    SELECT casino_id, min(s) AS s0, max(s) AS s1, min(pct) AS min_pct FROM runs GROUP BY casino_id, run
)
SELECT casino_id, make_timestamp(s0 * 1000000) AS first_breach, make_timestamp((s0 + 3600) * 1000000) AS fired_at,
       CASE WHEN s1 < (SELECT max(s) FROM ticks) THEN make_timestamp((s1 + 300) * 1000000) END AS resolved_at,
       CAST(min_pct AS DOUBLE) AS min_pct
FROM grouped WHERE s1 - s0 >= 3600
