-- Hourly RTP breaches over the feed's creation span, with and without removing the
-- top winner, per feed and window (every hourly end scored like the detector).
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
    ) l
    WHERE rn = 1 AND status IN ('COMPLETED', 'FINALIZED')
      AND (free_spins IS NULL OR free_spins IN ('', '0'))
      AND NOT EXISTS (SELECT 1 FROM latest_casinos c
                      WHERE NOT c.is_deleted AND c.is_test AND c.casino_id = coalesce(l.casino_id, ''))
      AND NOT EXISTS (SELECT 1 FROM fun f WHERE f.symbol = l.currency)
)
,
span AS (
    SELECT CAST(floor(epoch_us(min(created_at)) / 3600000000) AS BIGINT) + 1 AS e0,
           CAST(floor(epoch_us(max(created_at)) / 3600000000) AS BIGINT) + 1 AS e1
    FROM feed
),
hourly AS (
    SELECT game_type, game_id, casino_id, player_id, CAST(floor(epoch_us(created_at) / 3600000000) AS BIGINT) AS h,
           sum(bet_eur) AS bet, sum(win_eur) AS win, count(*) AS n
    FROM bets GROUP BY ALL
),
tiers AS (
    SELECT * FROM (VALUES ('4h', 4, 115.0, 10000, 50, 5000, 3000, 20, 300),
                          ('12h', 12, 108.0, 30000, 100, 15000, 8000, 30, 600),
                          ('24h', 24, 105.0, 60000, 200, 30000, 15000, 50, 1200))
        t(w, hrs, thr, s_eur, s_pl, s_act, l_eur, l_pl, l_act)
),
ends AS (SELECT t.e FROM span, range(span.e0, span.e1 + 1) t(e)),
pw AS (
    SELECT x.e, t.w, h.game_type, h.game_id, h.casino_id, h.player_id,
           sum(h.bet) AS bet, sum(h.win) AS win, sum(h.n) AS n
    FROM hourly h JOIN ends x ON h.h >= x.e - 24 AND h.h < x.e
    JOIN tiers t ON h.h >= x.e - t.hrs
    GROUP BY ALL
),
g AS (
    SELECT e, w, game_type, game_id, sum(bet) AS bet_eur, sum(win) AS win_eur, sum(n) AS actions,
           count(*) FILTER (WHERE bet > 0) AS players, greatest(max(win - bet), 0) AS top
    FROM pw GROUP BY ALL HAVING sum(bet) > 0
),
scored AS (
    SELECT g.game_type, g.w,
           (CAST(win_eur * 10000 AS HUGEINT) * 1000000) // CAST(bet_eur * 10000 AS HUGEINT) AS raw_units,
           (CAST((win_eur - top) * 10000 AS HUGEINT) * 1000000) // CAST(bet_eur * 10000 AS HUGEINT) AS ex_units,
           t.thr,
           CASE WHEN g.game_type = 'slot' THEN bet_eur >= t.s_eur AND players >= t.s_pl AND actions >= t.s_act
                ELSE bet_eur >= t.l_eur AND players >= t.l_pl AND actions >= t.l_act END AS gates_ok
    FROM g JOIN tiers t ON t.w = g.w
),
counts AS (
    SELECT game_type, w, count(*) FILTER (WHERE raw_units > thr * 10000) AS breach_raw,
           count(*) FILTER (WHERE ex_units > thr * 10000) AS breach_ex_top
    FROM scored WHERE gates_ok GROUP BY ALL
),
skeleton AS (SELECT f.game_type, t.w FROM (VALUES ('slot'), ('live')) f(game_type), tiers t)
SELECT s.game_type, s.w AS "window", CAST((SELECT e1 - e0 + 1 FROM span) AS BIGINT) AS ticks,
       CAST(coalesce(c.breach_raw, 0) AS BIGINT) AS breach_raw,
       CAST(coalesce(c.breach_ex_top, 0) AS BIGINT) AS breach_ex_top
FROM skeleton s LEFT JOIN counts c ON c.game_type = s.game_type AND c.w = s.w
