-- Rows per feed and creation hour that arrived after their minute or quarter-hour check.
WITH feed AS (
    SELECT 'slot' AS game_type, created_at, synced_at FROM slot_actions
    UNION ALL SELECT 'live', created_at, synced_at FROM live_bets
),
g AS (
    SELECT game_type, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS rows,
           count(*) FILTER (WHERE synced_at AT TIME ZONE 'UTC'
                            >= date_trunc('minute', created_at AT TIME ZONE 'UTC') + INTERVAL 3 MINUTE) AS after_minute,
           count(*) FILTER (WHERE synced_at AT TIME ZONE 'UTC'
                            >= time_bucket(INTERVAL 15 MINUTE, created_at AT TIME ZONE 'UTC') + INTERVAL 17 MINUTE)
               AS after_quarter
    FROM feed GROUP BY ALL
)
SELECT game_type, hour, CAST(rows AS BIGINT) AS rows, CAST(after_minute AS BIGINT) AS after_minute,
       CAST(after_quarter AS BIGINT) AS after_quarter, round_even(100.0 * after_minute / rows, 2) AS late_pct
FROM g
