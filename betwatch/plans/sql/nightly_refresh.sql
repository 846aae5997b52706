-- How the arrivals of each date changed the totals of each day: every bet by the newest of its
-- versions that had arrived by the end of that date.
WITH feed AS (
    SELECT 'slot' AS game_type, * FROM slot_actions UNION ALL SELECT 'live', * FROM live_bets
),
loads AS (SELECT DISTINCT CAST(synced_at AS DATE) AS load_day FROM feed),
latest AS (
    SELECT l.load_day, f.*,
           row_number() OVER (PARTITION BY l.load_day, f.game_type, f.bet_id ORDER BY f.version DESC) AS rn
    FROM loads l JOIN feed f ON CAST(f.synced_at AS DATE) <= l.load_day
),
totals AS (
    SELECT load_day, CAST(created_at AS DATE) AS day, game_type, count(*) AS bets,
           sum(CASE WHEN status IN ('COMPLETED', 'FINALIZED') THEN coalesce(bet_eur, 0) ELSE 0 END) AS bet_eur,
           sum(CASE WHEN status IN ('COMPLETED', 'FINALIZED') THEN coalesce(win_eur, 0) ELSE 0 END) AS win_eur
    FROM latest WHERE rn = 1 AND (game_type = 'live' OR bet_size > 0) GROUP BY ALL
),
grid AS (
    SELECT l.load_day, d.day, d.game_type, coalesce(t.bets, 0) AS bets, coalesce(t.bet_eur, 0) AS bet_eur,
           coalesce(t.win_eur, 0) AS win_eur
    FROM loads l CROSS JOIN (SELECT DISTINCT day, game_type FROM totals) d
    LEFT JOIN totals t ON t.load_day = l.load_day AND t.day = d.day AND t.game_type = d.game_type
),
changes AS (
    SELECT *, bets - coalesce(lag(bets) OVER w, 0) AS bets_change, bet_eur - coalesce(lag(bet_eur) OVER w, 0) AS bet_eur_change,
           win_eur - coalesce(lag(win_eur) OVER w, 0) AS win_eur_change
    FROM grid WINDOW w AS (PARTITION BY day, game_type ORDER BY load_day)
)
SELECT load_day, day, game_type, bets, bet_eur, win_eur, bets_change, bet_eur_change, win_eur_change
FROM changes WHERE bets_change <> 0 OR bet_eur_change <> 0 OR win_eur_change <> 0
