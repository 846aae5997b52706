-- Same 60-minute window [10:59, 11:59) on each of the 7 previous days (as_of 2025-06-09 12:01:00 UTC).
WITH test_casinos AS (
    SELECT casino_id FROM (
        SELECT casino_id, is_test, is_deleted,
               row_number() OVER (PARTITION BY casino_id ORDER BY version DESC, is_deleted DESC) AS rn
        FROM casinos
    ) WHERE rn = 1 AND NOT is_deleted AND is_test
),
placed AS (
    SELECT bet_id, game_id, casino_id, created_at FROM slot_actions WHERE bet_size > 0
    UNION ALL SELECT bet_id, game_id, casino_id, created_at FROM live_bets
),
covered AS (
    SELECT least(7, CAST(floor((epoch(TIMESTAMPTZ '2025-06-09 10:59:00+00') - epoch(min(created_at))) / 86400) AS INTEGER))
           AS covered_days
    FROM placed
),
days AS (SELECT d FROM range(1, 8) t(d)),
per_day AS (
    SELECT p.game_id, d.d AS day_offset, count(DISTINCT p.bet_id) AS day_bets
    FROM placed p JOIN days d
      ON p.created_at >= TIMESTAMPTZ '2025-06-09 10:59:00+00' - to_days(CAST(d.d AS INTEGER))
     AND p.created_at <  TIMESTAMPTZ '2025-06-09 11:59:00+00' - to_days(CAST(d.d AS INTEGER))
    WHERE NOT EXISTS (SELECT 1 FROM test_casinos t WHERE t.casino_id = p.casino_id)
    GROUP BY p.game_id, d.d
)
SELECT game_id, c.covered_days,
       CAST(count(*) FILTER (WHERE day_bets >= 5) AS INTEGER) AS busy_days,
       CAST(count(*) AS INTEGER) AS days_with_bets,
       round_even(avg(day_bets), 1) AS avg_bets
FROM per_day, covered c
WHERE day_offset <= c.covered_days
GROUP BY game_id, c.covered_days
