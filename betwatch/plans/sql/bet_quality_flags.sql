-- The six missing-dimension flags and the test flag on every feed row.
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
    SELECT 'slot' AS feed_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
)
SELECT feed_type, bet_id, version, created_at AT TIME ZONE 'UTC' AS created_at,
       (casino_id IS NULL OR casino_id = ''
        OR NOT EXISTS (SELECT 1 FROM cur_casinos c WHERE c.casino_id = f.casino_id)) AS bad_casino,
       NOT coalesce(regexp_full_match(country, '[A-Z]{2}'), false) AS bad_country,
       (game_id IS NULL OR game_id = '' OR NOT EXISTS (SELECT 1 FROM cur_games g WHERE g.game_id = f.game_id)) AS bad_game,
       (currency IS NULL OR currency = ''
        OR NOT EXISTS (SELECT 1 FROM cur_currencies c WHERE c.symbol = f.currency)) AS bad_currency,
       (player_id IS NULL OR player_id = '') AS bad_player,
       coalesce(bet_size > 0 AND (bet_eur IS NULL OR bet_eur = 0), false) AS bad_eur,
       EXISTS (SELECT 1 FROM cur_casinos c WHERE c.is_test AND c.casino_id = f.casino_id) AS is_test
FROM feed f
