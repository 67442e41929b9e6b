-- Accuracy per difficulty level (NULL reads as unclassified).
SELECT coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level,
       count(*)::BIGINT AS total_solved,
       count(*) FILTER (WHERE coalesce(ai_answer = correct_answer, false))::BIGINT AS n_correct,
       100.0 * count(*) FILTER (WHERE coalesce(ai_answer = correct_answer, false)) / count(*) AS accuracy_pct
FROM questions WHERE ai_answer IS NOT NULL
GROUP BY 1
