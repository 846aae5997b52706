-- Per rule and UTC day of the evaluation states: instances that fired, firing
-- episodes, firing and error ticks, and notifications (ticks with a firing or
-- resolved alert, one digest per rule and tick).
WITH numeric AS (
    SELECT r.rule_name, r.eval_ts, r.row_no, r.value,
           map_concat(map_from_entries(list_filter(map_entries(r.labels), lambda e: NOT list_contains(map_keys(a.labels), e.key))),
                      a.labels) AS full_labels,
           a.threshold, a.pending_s
    FROM rule_rows r JOIN alert_rules a ON a.rule_name = r.rule_name
    WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND NOT isinf(r.value)
),
keyed AS (
    SELECT *, list_sort(map_entries(full_labels)) AS instance FROM numeric
),
instances AS (
    SELECT rule_name, eval_ts, instance, arg_max(value, row_no) AS value, any_value(threshold) AS threshold
    FROM keyed GROUP BY rule_name, eval_ts, instance
),
conditions AS (SELECT *, value > threshold AS breach FROM instances),
ticks AS (SELECT DISTINCT rule_name, eval_ts, coalesce(failed, false) AS failed FROM rule_evals),
firsts AS (
    SELECT rule_name, instance, min(eval_ts) AS first_ts FROM conditions WHERE breach GROUP BY rule_name, instance
),
grid AS (
    SELECT f.rule_name, f.instance, t.eval_ts, t.failed,
           coalesce(c.breach, false) AND NOT t.failed AS b, a.pending_s
    FROM firsts f
    JOIN ticks t ON t.rule_name = f.rule_name AND t.eval_ts >= f.first_ts
    JOIN alert_rules a ON a.rule_name = f.rule_name
    LEFT JOIN conditions c ON c.rule_name = f.rule_name AND c.instance = f.instance AND c.eval_ts = t.eval_ts
),
runs AS (
    SELECT *, sum(CASE WHEN b THEN 0 ELSE 1 END) OVER (PARTITION BY rule_name, instance ORDER BY eval_ts
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM grid
),
starts AS (
    SELECT *, min(CASE WHEN b THEN eval_ts END) OVER (PARTITION BY rule_name, instance, run_id) AS run_start
    FROM runs
),
firing AS (
    SELECT *, b AND (epoch_us(eval_ts) - epoch_us(run_start)) / 1e6 >= pending_s AS is_firing FROM starts
),
states AS (
    SELECT rule_name, instance, eval_ts,
           CASE WHEN failed THEN 'error'
                WHEN is_firing THEN 'firing'
                WHEN b THEN 'pending'
                WHEN coalesce(lag(is_firing) OVER w, false) THEN 'resolved'
                ELSE 'normal' END AS state
    FROM firing
    WINDOW w AS (PARTITION BY rule_name, instance ORDER BY eval_ts)
),
with_prev AS (
    SELECT *, lag(state) OVER (PARTITION BY rule_name, instance ORDER BY eval_ts) AS prev_state FROM states
),
noise AS (
    SELECT rule_name, CAST(eval_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           count(DISTINCT instance) FILTER (WHERE state = 'firing') AS firing_instances,
           count(*) FILTER (WHERE state = 'firing' AND (prev_state IS NULL OR prev_state <> 'firing')) AS episodes,
           count(*) FILTER (WHERE state = 'firing') AS firing_ticks,
           count(*) FILTER (WHERE state = 'error') AS error_ticks
    FROM with_prev GROUP BY ALL
),
digests AS (
    SELECT rule_name, CAST(eval_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT eval_ts) AS notifications
    FROM states WHERE state IN ('firing', 'resolved') GROUP BY ALL
)
SELECT n.rule_name, n.day, CAST(n.firing_instances AS BIGINT) AS firing_instances, CAST(n.episodes AS BIGINT) AS episodes,
       CAST(n.firing_ticks AS BIGINT) AS firing_ticks, CAST(n.error_ticks AS BIGINT) AS error_ticks,
       CAST(coalesce(d.notifications, 0) AS BIGINT) AS notifications
FROM noise n LEFT JOIN digests d ON d.rule_name = n.rule_name AND d.day = n.day
