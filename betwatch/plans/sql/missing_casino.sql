-- casino (wlId) check on the last closed minute [11:58, 11:59) at as_of 2025-06-09 12:01:00 UTC.
WITH latest_casinos AS (
    SELECT casino_id, is_test, is_deleted FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1
),
cur_casinos AS (SELECT casino_id, is_test FROM latest_casinos WHERE NOT is_deleted),
cur_games AS (
    SELECT game_id FROM (
        SELECT game_id, is_deleted,
               row_number() OVER (PARTITION BY game_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM games
    ) WHERE rn = 1 AND NOT is_deleted
),
cur_currencies AS (
    SELECT symbol FROM (
        SELECT symbol, is_deleted,
               row_number() OVER (PARTITION BY symbol ORDER BY version DESC, is_deleted DESC) AS rn
        FROM currencies
    ) WHERE rn = 1 AND NOT is_deleted
),
feed AS (
    SELECT 'slot' AS feed_type, * FROM slot_actions
    UNION ALL
    SELECT 'live' AS feed_type, * FROM live_bets
),
flagged AS (
    SELECT feed_type, created_at,
           (casino_id IS NULL OR casino_id = ''
            OR NOT EXISTS (SELECT 1 FROM cur_casinos c WHERE c.casino_id = f.casino_id)) AS bad_casino,
           NOT coalesce(regexp_full_match(country, '[A-Z]{2}'), false) AS bad_country,
           (game_id IS NULL OR game_id = ''
            OR NOT EXISTS (SELECT 1 FROM cur_games g WHERE g.game_id = f.game_id)) AS bad_game,
           (currency IS NULL OR currency = ''
            OR NOT EXISTS (SELECT 1 FROM cur_currencies c WHERE c.symbol = f.currency)) AS bad_currency,
           (player_id IS NULL OR player_id = '') AS bad_player,
           (bet_size > 0 AND (bet_eur IS NULL OR bet_eur = 0)) AS bad_eur
    FROM feed f
    WHERE created_at >= TIMESTAMPTZ '2025-06-09 11:58:00+00' AND created_at < TIMESTAMPTZ '2025-06-09 11:59:00+00'
      AND NOT EXISTS (SELECT 1 FROM cur_casinos t WHERE t.is_test AND t.casino_id = f.casino_id)
),
rates AS (
    SELECT feed_type, count(*) AS n,
           count(*) FILTER (WHERE bad_casino) AS h_casino,
           count(*) FILTER (WHERE bad_country) AS h_country,
           count(*) FILTER (WHERE bad_game) AS h_game,
           count(*) FILTER (WHERE bad_currency) AS h_currency,
           count(*) FILTER (WHERE bad_player) AS h_player,
           count(*) FILTER (WHERE bad_eur) AS h_eur
    FROM flagged GROUP BY feed_type
)
SELECT feed_type, 'casino (wlId)' AS field,
       CASE WHEN h_casino = 0 THEN 0.0 ELSE greatest(round_even(100.0 * h_casino / n, 4), 0.0001) END AS null_pct
FROM rates
