-- Settled real-money slot totals per 15 minutes, game, casino and player, by newest version.
WITH latest_casinos AS (
    SELECT casino_id, is_test, is_deleted FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1
),
fun AS (
    SELECT symbol FROM (
        SELECT symbol, is_fun, is_deleted,
               row_number() OVER (PARTITION BY symbol ORDER BY version DESC, is_deleted DESC) AS rn
        FROM currencies
    ) WHERE rn = 1 AND NOT is_deleted AND is_fun
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY version DESC) AS rn FROM slot_actions
    ) WHERE rn = 1
)
SELECT time_bucket(INTERVAL 15 MINUTE, created_at AT TIME ZONE 'UTC') AS bucket, game_id,
       coalesce(casino_id, '') AS casino_id, coalesce(player_id, '') AS player_id,
       sum(coalesce(bet_eur, 0)) AS bet_eur, sum(coalesce(win_eur, 0)) AS win_eur, CAST(count(*) AS BIGINT) AS actions
FROM latest l
WHERE status IN ('COMPLETED', 'FINALIZED')
  AND (free_spins IS NULL OR free_spins IN ('', '0'))
  AND NOT EXISTS (SELECT 1 FROM latest_casinos c WHERE NOT c.is_deleted AND c.is_test AND c.casino_id = l.casino_id)
  AND NOT EXISTS (SELECT 1 FROM fun f WHERE f.symbol = l.currency)
GROUP BY ALL
