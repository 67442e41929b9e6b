-- Calls, errors, retry waits and questions per model and UTC day of request.
WITH d AS (SELECT DISTINCT reply_id, question_id, model_id, attempt, requested_at, error FROM solver_replies),
c AS (SELECT *, CAST(requested_at AS DATE) AS day,
             coalesce(contains(error, '429') OR contains(error, 'RESOURCE_EXHAUSTED') OR contains(error, '503')
                      OR contains(error, 'UNAVAILABLE') OR contains(error, 'high demand'), false) AS retryable
      FROM d),
w AS (SELECT *, CASE WHEN NOT retryable THEN NULL
                     WHEN regexp_matches(error, 'retry in (\d+\.?\d*)s')
                          THEN CAST(regexp_extract(error, 'retry in (\d+\.?\d*)s', 1) AS DOUBLE) + 2
                     WHEN contains(error, '503') OR contains(error, 'UNAVAILABLE') THEN 120.0 * (attempt + 1)
                     ELSE 60.0 END AS wait_s
      FROM c)
SELECT model_id, day, count(*)::BIGINT AS n_calls, count(error)::BIGINT AS n_errors,
       count(*) FILTER (WHERE retryable)::BIGINT AS n_retryable,
       coalesce(sum(wait_s) FILTER (WHERE retryable AND attempt < 2), 0.0) AS waited_s,
       count(DISTINCT question_id)::BIGINT AS n_questions
FROM w GROUP BY model_id, day
