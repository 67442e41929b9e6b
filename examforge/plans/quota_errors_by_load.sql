-- Calls and quota errors per model and number of calls in the minute up to each call.
WITH calls AS (SELECT DISTINCT reply_id, model_id, requested_at, error FROM solver_replies),
paced AS (SELECT *, count(*) OVER (PARTITION BY model_id ORDER BY epoch_us(requested_at)
                                   RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS calls_per_minute FROM calls)
SELECT model_id, calls_per_minute, count(*) AS n_calls,
       count(*) FILTER (WHERE contains(error, '429') OR contains(error, 'RESOURCE_EXHAUSTED')) AS n_quota_errors
FROM paced GROUP BY ALL
