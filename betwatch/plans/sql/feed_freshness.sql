-- Newest arrived bet per feed at as_of 2025-06-09 12:01:00 UTC.
WITH feed AS (
    SELECT 'slot' AS game_type, created_at, synced_at FROM slot_actions
    UNION ALL SELECT 'live', created_at, synced_at FROM live_bets
)
SELECT game_type, max(created_at) AT TIME ZONE 'UTC' AS last_created_at,
       max(synced_at) AT TIME ZONE 'UTC' AS last_synced_at,
       (epoch_us(TIMESTAMPTZ '2025-06-09 12:01:00+00') - epoch_us(max(created_at))) / 1e6 AS lag_s
FROM feed WHERE synced_at <= TIMESTAMPTZ '2025-06-09 12:01:00+00'
GROUP BY game_type
