-- Games paying above target even without their top winner, windows ending 2025-06-09 12:00 UTC.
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
),
pw AS (
    SELECT game_type, game_id, casino_id, player_id, '4h' AS "window", bet_4h AS bet, win_4h AS win, bets_4h AS n FROM players
    UNION ALL SELECT game_type, game_id, casino_id, player_id, '12h', bet_12h, win_12h, bets_12h FROM players
    UNION ALL SELECT game_type, game_id, casino_id, player_id, '24h', bet_24h, win_24h, bets_24h FROM players
),
g AS (
    SELECT game_type, game_id, "window", sum(bet) AS bet_eur, sum(win) AS win_eur, CAST(sum(n) AS BIGINT) AS actions,
           CAST(count(*) FILTER (WHERE bet > 0) AS BIGINT) AS players, greatest(max(win - bet), 0) AS top_net_win
    FROM pw GROUP BY game_type, game_id, "window" HAVING sum(bet) > 0
),
scored AS (
    SELECT *,
           CAST((CAST(win_eur * 10000 AS HUGEINT) * 1000000) // CAST(bet_eur * 10000 AS HUGEINT) AS BIGINT) AS raw_units,
           CAST((CAST((win_eur - top_net_win) * 10000 AS HUGEINT) * 1000000) // CAST(bet_eur * 10000 AS HUGEINT) AS BIGINT)
               AS ex_units,
           CASE "window" WHEN '4h' THEN 115.0 WHEN '12h' THEN 108.0 ELSE 105.0 END AS threshold,
           CASE WHEN game_type = 'slot' THEN
                CASE "window" WHEN '4h' THEN bet_eur >= 10000 AND players >= 50 AND actions >= 5000
                            WHEN '12h' THEN bet_eur >= 30000 AND players >= 100 AND actions >= 15000
                            ELSE bet_eur >= 60000 AND players >= 200 AND actions >= 30000 END
                ELSE
                CASE "window" WHEN '4h' THEN bet_eur >= 3000 AND players >= 20 AND actions >= 300
                            WHEN '12h' THEN bet_eur >= 8000 AND players >= 30 AND actions >= 600
                            ELSE bet_eur >= 15000 AND players >= 50 AND actions >= 1200 END
           END AS gates_ok
    FROM g
)
SELECT s.game_id, coalesce(n.name, s.game_id) AS game_name, s.game_type, s."window",
       CAST(CAST(s.threshold AS INTEGER) AS VARCHAR) AS threshold_pct,
       CAST(round_even(CAST(s.raw_units AS DECIMAL(20, 0)) / 10000, 2) AS DOUBLE) AS rtp_actual_pct
FROM scored s LEFT JOIN game_names n ON n.game_id = s.game_id
WHERE s.gates_ok AND s.ex_units > s.threshold * 10000
ORDER BY rtp_actual_pct DESC, s.game_type, s.game_id, s."window"
LIMIT 500
