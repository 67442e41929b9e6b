-- Calls, errors and retryable errors per model and UTC hour of request.
WITH d AS (SELECT DISTINCT reply_id, model_id, requested_at, error FROM solver_replies)
SELECT model_id, time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       count(*)::BIGINT AS n_calls, count(error)::BIGINT AS n_errors,
       count(*) FILTER (WHERE contains(error, '429') OR contains(error, 'RESOURCE_EXHAUSTED') OR contains(error, '503')
                        OR contains(error, 'UNAVAILABLE') OR contains(error, 'high demand'))::BIGINT AS n_retryable
FROM d GROUP BY 1, 2
