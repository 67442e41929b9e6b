-- The latest delivered attempt per question and model.
WITH d AS (SELECT DISTINCT * FROM solver_replies)
SELECT question_id, model_id, reply_id, attempt, requested_at, received_at, reply, error
FROM (SELECT *, row_number() OVER (PARTITION BY question_id, model_id
                                   ORDER BY received_at DESC, reply_id DESC) AS rn FROM d)
WHERE rn = 1
