-- Empty or unknown casino, game and currency values over the whole feed.
WITH latest AS (
    SELECT 'casino' AS dimension, casino_id AS k, is_deleted FROM (
        SELECT casino_id, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn FROM casinos
    ) WHERE rn = 1
    UNION ALL
    SELECT 'game', game_id, is_deleted FROM (
        SELECT game_id, is_deleted,
               row_number() OVER (PARTITION BY game_id ORDER BY version DESC, is_deleted DESC) AS rn FROM games
    ) WHERE rn = 1
    UNION ALL
    SELECT 'currency', symbol, is_deleted FROM (
        SELECT symbol, is_deleted,
               row_number() OVER (PARTITION BY symbol ORDER BY version DESC, is_deleted DESC) AS rn FROM currencies
    ) WHERE rn = 1
),
feed AS (
    SELECT 'slot' AS feed_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
),
vals AS (
    SELECT 'casino' AS dimension, feed_type, coalesce(casino_id, '') AS value, created_at FROM feed
    UNION ALL SELECT 'game', feed_type, coalesce(game_id, ''), created_at FROM feed
    UNION ALL SELECT 'currency', feed_type, coalesce(currency, ''), created_at FROM feed
)
SELECT v.dimension, v.feed_type, v.value, CAST(count(*) AS BIGINT) AS rows,
       min(v.created_at) AT TIME ZONE 'UTC' AS first_seen, max(v.created_at) AT TIME ZONE 'UTC' AS last_seen,
       CASE WHEN bool_or(l.is_deleted) AND v.value <> '' THEN 'deleted' ELSE 'never' END AS known
FROM vals v LEFT JOIN latest l ON l.dimension = v.dimension AND l.k = v.value
WHERE v.value = '' OR l.k IS NULL OR l.is_deleted
GROUP BY v.dimension, v.feed_type, v.value
