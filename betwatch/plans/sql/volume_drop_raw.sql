-- Volume drop on raw rows at as_of 2025-06-09 12:01:00 UTC:
-- current quarter [11:30, 11:45), baseline [06-08 10:30, 06-09 10:30).
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
feed AS (
    SELECT 'slot' AS game_type, game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL
    SELECT 'live' AS game_type, game_id, casino_id, created_at FROM live_bets
),
counts AS (
    SELECT game_type, game_id,
           count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 11:30:00+00'
                              AND created_at <  TIMESTAMPTZ '2025-06-09 11:45:00+00') AS cur,
           count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-08 10:30:00+00'
                              AND created_at <  TIMESTAMPTZ '2025-06-09 10:30:00+00') AS base
    FROM feed f
    WHERE created_at >= TIMESTAMPTZ '2025-06-08 10:30:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 11:45:00+00'
      AND NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = f.casino_id)
    GROUP BY game_type, game_id
),
scored AS (
    SELECT game_type, game_id, cur, base FROM counts
    UNION ALL
    SELECT 'all', 'ALL_GAMES', sum(cur), sum(base) FROM counts
)
SELECT s.game_id,
       CASE WHEN s.game_type = 'all' THEN 'All games (platform total)' ELSE coalesce(n.name, s.game_id) END AS game_name,
       s.game_type,
       CASE WHEN s.game_type = 'all' THEN '50' ELSE '25' END AS threshold_pct,
       round_even(100.0 * cur / (base / 96.0), 1) AS pct_of_baseline
FROM scored s LEFT JOIN game_names n ON n.game_id = s.game_id
WHERE base / 96.0 >= 25
  AND 100.0 * cur / (base / 96.0) < CASE WHEN s.game_type = 'all' THEN 50 ELSE 25 END
ORDER BY pct_of_baseline, s.game_type, s.game_id
LIMIT 500
