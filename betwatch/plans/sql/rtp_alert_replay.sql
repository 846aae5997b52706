-- Payout alerts of the busy period: the rule at every 5-minute tick, runs of breaching
-- ticks, and those that lasted the 15 minutes until they fire.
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
    SELECT 'slot' AS game_type, * FROM peak_slot_actions UNION ALL SELECT 'live', * FROM peak_live_bets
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
),
span AS (
    SELECT epoch_us(min(created_at)) // 300000000 * 300 AS t0, epoch_us(max(created_at)) AS t1 FROM feed
),
ticks AS (
    SELECT t.s, t.s // 900 AS e FROM span, range(span.t0, span.t1 // 1000000 + 1, 300) t(s) WHERE t.s * 1000000 < span.t1
),
tiers AS (
    SELECT * FROM (VALUES ('4h', 4, 115.0, 10000, 50, 5000, 3000, 20, 300),
                          ('12h', 12, 108.0, 30000, 100, 15000, 8000, 30, 600),
                          ('24h', 24, 105.0, 60000, 200, 30000, 15000, 50, 1200))
        t(w, hrs, thr, s_eur, s_pl, s_act, l_eur, l_pl, l_act)
),
quarters AS (
    SELECT game_type, game_id, casino_id, player_id, epoch_us(created_at) // 900000000 AS q,
           sum(bet_eur) AS bet, sum(win_eur) AS win, count(*) AS n
    FROM bets GROUP BY ALL
),
pw AS (
    SELECT x.e, t.w, p.game_type, p.game_id, p.casino_id, p.player_id,
           sum(p.bet) AS bet, sum(p.win) AS win, sum(p.n) AS n
    FROM quarters p JOIN (SELECT DISTINCT e FROM ticks) x ON p.q >= x.e - 96 AND p.q < x.e
    JOIN tiers t ON p.q >= x.e - 4 * t.hrs
    GROUP BY ALL
),
g AS (
    SELECT e, w, game_type, game_id, sum(bet) AS bet_eur, sum(win) AS win_eur, sum(n) AS actions,
           count(*) FILTER (WHERE bet > 0) AS players, greatest(max(win - bet), 0) AS top
    FROM pw GROUP BY ALL HAVING sum(bet) > 0
),
scored AS (
    SELECT g.e, g.game_type, g.game_id, g.w,
           (CAST(win_eur * 10000 AS HUGEINT) * 1000000) // CAST(bet_eur * 10000 AS HUGEINT) AS raw_units,
           (CAST((win_eur - top) * 10000 AS HUGEINT) * 1000000) // CAST(bet_eur * 10000 AS HUGEINT) AS ex_units,
           t.thr,
           CASE WHEN g.game_type = 'slot' THEN bet_eur >= t.s_eur AND players >= t.s_pl AND actions >= t.s_act
                ELSE bet_eur >= t.l_eur AND players >= t.l_pl AND actions >= t.l_act END AS gates_ok
    FROM g JOIN tiers t ON t.w = g.w
),
hits AS (
    SELECT x.s, s.game_type, s.game_id, s.w, round_even(s.raw_units / 10000.0, 2) AS pct
    FROM scored s JOIN ticks x ON x.e = s.e WHERE s.gates_ok AND s.ex_units > s.thr * 10000
),
runs AS (
    SELECT *, s - 300 * row_number() OVER (PARTITION BY game_type, game_id, w ORDER BY s) AS run FROM hits
),
grouped AS (
    SELECT game_type, game_id, w, min(s) AS s0, max(s) AS s1, max(pct) AS pct FROM runs GROUP BY game_type, game_id, w, run
)
SELECT game_type, game_id, w AS "window", make_timestamp(s0 * 1000000) AS first_breach,
       make_timestamp((s0 + 900) * 1000000) AS fired_at,
       CASE WHEN s1 < (SELECT max(s) FROM ticks) THEN make_timestamp((s1 + 300) * 1000000) END AS resolved_at,
       CAST(pct AS DOUBLE) AS max_rtp_pct
FROM grouped
WHERE s1 - s0 >= 900
