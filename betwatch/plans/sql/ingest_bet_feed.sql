-- Normalised bet rows; rows without bet id, creation time or version, or with a negative stake, are left out.
WITH feed AS (
    SELECT 'slot' AS game_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
)
SELECT game_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, bet_id, version,
       created_at AT TIME ZONE 'UTC' AS created_at, synced_at AT TIME ZONE 'UTC' AS synced_at, game_id,
       coalesce(casino_id, '') AS casino_id, coalesce(player_id, '') AS player_id, coalesce(country, '') AS country,
       coalesce(currency, '') AS currency, bet_size, coalesce(bet_eur, 0) AS bet_eur, coalesce(win_eur, 0) AS win_eur,
       status, free_spins
FROM feed
WHERE bet_id IS NOT NULL AND bet_id <> '' AND created_at IS NOT NULL AND version IS NOT NULL
  AND NOT coalesce(bet_size < 0, false)
