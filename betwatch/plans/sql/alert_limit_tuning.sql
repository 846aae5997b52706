-- Breaching ticks, alerts that fired and their games in the busy period, for candidate
-- limits of the payout and the volume alert.
WITH payout AS (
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
    )
    SELECT s.*, x.s AS tick_s FROM scored s JOIN ticks x ON x.e = s.e WHERE s.gates_ok
),
volume AS (
    WITH test_casinos AS (
        SELECT casino_id FROM (
            SELECT casino_id, is_test, is_deleted,
                   row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
            FROM casinos
        ) WHERE rn = 1 AND NOT is_deleted AND is_test
    ),
    all_rows AS (
        SELECT created_at FROM peak_slot_actions UNION ALL SELECT created_at FROM peak_live_bets
    ),
    span AS (
        SELECT CAST(floor(epoch_us(min(created_at)) / 300000000) AS BIGINT) AS k0,
               CAST(floor(epoch_us(max(created_at)) / 300000000) AS BIGINT) AS k1
        FROM all_rows
    ),
    placed AS (
        SELECT 'slot' AS game_type, bet_id, game_id, casino_id, created_at FROM peak_slot_actions WHERE bet_size > 0
        UNION ALL SELECT 'live', bet_id, game_id, casino_id, created_at FROM peak_live_bets
    ),
    per_game AS (
        SELECT game_type, game_id, CAST(floor(epoch_us(created_at) / 900000000) AS BIGINT) AS b,
               count(DISTINCT bet_id) AS n
        FROM placed p
        WHERE NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = p.casino_id)
        GROUP BY ALL
    ),
    counts AS (
        SELECT * FROM per_game
        UNION ALL SELECT 'all', 'ALL_GAMES', b, sum(n) FROM per_game GROUP BY b
    ),
    ticks AS (
        SELECT g.game_type, g.game_id, t.k, CAST(floor((t.k * 300 - 120) / 900) AS BIGINT) AS e
        FROM (SELECT DISTINCT game_type, game_id FROM counts) g, span, range(span.k0, span.k1 + 1) t(k)
    ),
    cur AS (
        SELECT x.game_type, x.game_id, x.k, coalesce(sum(c.n), 0) AS cur
        FROM ticks x LEFT JOIN counts c ON c.game_type = x.game_type AND c.game_id = x.game_id AND c.b = x.e - 1
        GROUP BY ALL
    ),
    base AS (
        SELECT x.game_type, x.game_id, x.k, coalesce(sum(c.n), 0) AS base
        FROM ticks x LEFT JOIN counts c
          ON c.game_type = x.game_type AND c.game_id = x.game_id AND c.b BETWEEN x.e - 101 AND x.e - 6
        GROUP BY ALL
    )
    SELECT c.game_type, c.game_id, c.k, c.cur, b.base
    FROM cur c JOIN base b ON b.game_type = c.game_type AND b.game_id = c.game_id AND b.k = c.k
    WHERE b.base / 96.0 >= 25
),
limits AS (
    SELECT 'game_rtp_spike' AS rule_name, s.scope, l.p, 900 AS pending
    FROM (VALUES ('4h'), ('12h'), ('24h')) s(scope), range(100, 201, 5) l(p)
    UNION ALL
    SELECT 'bet_volume_drop', s.scope, l.p, 3600 FROM (VALUES ('game'), ('platform')) s(scope), range(5, 100, 5) l(p)
),
hits AS (
    SELECT l.rule_name, l.scope, l.p, l.pending, x.game_type, x.game_id, x.tick_s
    FROM limits l JOIN payout x ON l.rule_name = 'game_rtp_spike' AND l.scope = x.w AND x.ex_units > l.p * 10000
    UNION ALL
    SELECT l.rule_name, l.scope, l.p, l.pending, x.game_type, x.game_id, x.k * 300
    FROM limits l JOIN volume x ON l.rule_name = 'bet_volume_drop' AND (l.scope = 'platform') = (x.game_type = 'all')
     AND 100.0 * 96 * x.cur < l.p * x.base
),
numbered AS (
    SELECT *, tick_s - 300 * row_number() OVER (PARTITION BY rule_name, scope, p, game_type, game_id ORDER BY tick_s) AS run FROM hits
),
runs AS (
    SELECT rule_name, scope, p, game_type, game_id, count(*) AS n, max(tick_s) - min(tick_s) >= any_value(pending) AS fired
    FROM numbered GROUP BY rule_name, scope, p, game_type, game_id, run
)
SELECT l.rule_name, l.scope, CAST(l.p AS INTEGER) AS limit_pct, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS breach_ticks,
       count(*) FILTER (WHERE r.fired) AS alerts,
       count(DISTINCT r.game_type || '/' || r.game_id) FILTER (WHERE r.fired) AS games
FROM limits l LEFT JOIN runs r ON r.rule_name = l.rule_name AND r.scope = l.scope AND r.p = l.p
GROUP BY l.rule_name, l.scope, l.p
