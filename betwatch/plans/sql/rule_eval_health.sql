-- Evaluations, failures, slowest run and longest gap per rule and day.
WITH e AS (
    SELECT rule_name, eval_ts, failed, duration_ms,
           (epoch_us(eval_ts) - epoch_us(lag(eval_ts) OVER (PARTITION BY rule_name ORDER BY eval_ts))) / 1e6 AS gap
    FROM rule_evals
)
SELECT rule_name, CAST(eval_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS evals,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
       round_even(100.0 * count(*) FILTER (WHERE failed) / count(*), 2) AS failed_pct,
       max(duration_ms) AS max_duration_ms, max(gap) AS max_gap_s
FROM e GROUP BY ALL
