-- Accuracy per academic year of registered papers.
SELECT p.academic_year, count(*)::BIGINT AS total_solved,
       count(*) FILTER (WHERE coalesce(q.ai_answer = q.correct_answer, false))::BIGINT AS n_correct,
       100.0 * count(*) FILTER (WHERE coalesce(q.ai_answer = q.correct_answer, false)) / count(*) AS accuracy_pct
FROM questions q JOIN exam_papers p ON p.id = q.paper_id
WHERE q.ai_answer IS NOT NULL
GROUP BY p.academic_year
