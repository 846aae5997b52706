-- Stage of every current catalog game at as_of 2025-06-09 12:01:00 UTC, nothing excluded.
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
catalog AS (
    SELECT game_id FROM (
        SELECT game_id, is_deleted,
               row_number() OVER (PARTITION BY game_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM games
    ) WHERE rn = 1 AND NOT is_deleted
),
bets AS (
    SELECT game_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
          UNION ALL SELECT game_id, casino_id, created_at FROM live_bets) f
    WHERE created_at < TIMESTAMPTZ '2025-06-09 12:01:00+00'
      AND NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = f.casino_id)
),
per_game AS (
    SELECT game_id, min(day) AS first_bet_day, max(day) AS last_bet_day,
           count(*) FILTER (WHERE day = DATE '2025-06-08') AS yday
    FROM bets GROUP BY game_id
)
SELECT c.game_id, coalesce(n.name, c.game_id) AS game_name,
       CASE WHEN p.first_bet_day IS NULL THEN 'pre-launch'
            WHEN p.first_bet_day >= DATE '2025-06-02' THEN 'new release'
            WHEN p.yday = 0 THEN 'retired'
            ELSE 'established' END AS stage,
       p.first_bet_day, p.last_bet_day
FROM catalog c LEFT JOIN per_game p ON p.game_id = c.game_id LEFT JOIN game_names n ON n.game_id = c.game_id
