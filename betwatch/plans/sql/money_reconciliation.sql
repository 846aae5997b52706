-- Payout-detector stakes against the daily rollup's non-promo, non-test totals per day and feed.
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
    SELECT game_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(bet_eur, 0) AS bet,
           coalesce(win_eur, 0) AS win,
           NOT EXISTS (SELECT 1 FROM fun f WHERE f.symbol = l.currency) AS det,
           (game_type = 'live' OR bet_size > 0) AS daily
    FROM (SELECT *, row_number() OVER (PARTITION BY game_type, bet_id ORDER BY version DESC) AS rn FROM feed) l
    WHERE rn = 1 AND status IN ('COMPLETED', 'FINALIZED') AND (free_spins IS NULL OR free_spins IN ('', '0'))
      AND NOT EXISTS (SELECT 1 FROM latest_casinos c
                      WHERE NOT c.is_deleted AND c.is_test AND c.casino_id = coalesce(l.casino_id, ''))
),
g AS (
    SELECT day, game_type,
           coalesce(sum(bet) FILTER (WHERE det), 0) AS det_bet_eur, coalesce(sum(win) FILTER (WHERE det), 0) AS det_win_eur,
           coalesce(sum(bet) FILTER (WHERE daily), 0) AS daily_bet_eur,
           coalesce(sum(win) FILTER (WHERE daily), 0) AS daily_win_eur
    FROM bets WHERE det OR daily GROUP BY day, game_type
)
SELECT day, game_type, det_bet_eur, det_win_eur, daily_bet_eur, daily_win_eur,
       CASE WHEN det_bet_eur <> 0 THEN CAST(round_even(CAST(det_win_eur AS DECIMAL(38, 4)) * 100 / det_bet_eur, 2) AS DOUBLE) END AS det_rtp,
       CASE WHEN daily_bet_eur <> 0 THEN CAST(round_even(CAST(daily_win_eur AS DECIMAL(38, 4)) * 100 / daily_bet_eur, 2) AS DOUBLE) END AS daily_rtp,
       round_even(CASE WHEN det_bet_eur <> 0 THEN 100.0 * CAST(det_win_eur AS DOUBLE) / CAST(det_bet_eur AS DOUBLE) END
                - CASE WHEN daily_bet_eur <> 0 THEN 100.0 * CAST(daily_win_eur AS DOUBLE) / CAST(daily_bet_eur AS DOUBLE) END, 2)
           AS rtp_gap_pp
FROM g
