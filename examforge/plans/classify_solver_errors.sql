-- Failed calls: retryable or fatal, and the wait before the next attempt.
WITH d AS (SELECT DISTINCT reply_id, question_id, attempt, error FROM solver_replies WHERE error IS NOT NULL),
c AS (SELECT *, (contains(error, '429') OR contains(error, 'RESOURCE_EXHAUSTED') OR contains(error, '503')
                 OR contains(error, 'UNAVAILABLE') OR contains(error, 'high demand')) AS retryable FROM d)
SELECT reply_id, question_id, attempt, retryable,
       CASE WHEN NOT retryable THEN NULL
            WHEN regexp_matches(error, 'retry in (\d+\.?\d*)s')
                 THEN CAST(regexp_extract(error, 'retry in (\d+\.?\d*)s', 1) AS DOUBLE) + 2
            WHEN contains(error, '503') OR contains(error, 'UNAVAILABLE') THEN 120.0 * (attempt + 1)
            ELSE 60.0 END AS wait_s
FROM c
