-- Per-player settled real-money totals over 4, 12 and 24 h ending 2025-06-09 12:00 UTC.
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
feed AS (
    SELECT 'slot' AS game_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
),
bets AS (
    SELECT game_type, bet_id, created_at, game_id, coalesce(casino_id, '') AS casino_id,
           coalesce(player_id, '') AS player_id, coalesce(bet_eur, 0) AS bet_eur, coalesce(win_eur, 0) AS win_eur
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_type, bet_id ORDER BY version DESC) AS rn FROM feed
        WHERE created_at >= TIMESTAMPTZ '2025-06-08 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 12:00:00+00'
    ) l
    WHERE rn = 1 AND status IN ('COMPLETED', 'FINALIZED')
      AND (free_spins IS NULL OR free_spins IN ('', '0'))
      AND NOT EXISTS (SELECT 1 FROM latest_casinos c
                      WHERE NOT c.is_deleted AND c.is_test AND c.casino_id = coalesce(l.casino_id, ''))
      AND NOT EXISTS (SELECT 1 FROM fun f WHERE f.symbol = l.currency)
),
players AS (
    SELECT game_type, game_id, casino_id, player_id,
           coalesce(sum(bet_eur) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 08:00:00+00'), 0) AS bet_4h,
           coalesce(sum(win_eur) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 08:00:00+00'), 0) AS win_4h,
           CAST(count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 08:00:00+00') AS BIGINT) AS bets_4h,
           coalesce(sum(bet_eur) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 00:00:00+00'), 0) AS bet_12h,
           coalesce(sum(win_eur) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 00:00:00+00'), 0) AS win_12h,
           CAST(count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-06-09 00:00:00+00') AS BIGINT) AS bets_12h,
           sum(bet_eur) AS bet_24h, sum(win_eur) AS win_24h, CAST(count(*) AS BIGINT) AS bets_24h
    FROM bets GROUP BY game_type, game_id, casino_id, player_id
)
SELECT * FROM players
