-- Answered and pending questions per registered paper.
SELECT p.id AS paper_id, p.academic_year, p.code,
       count(q.id)::BIGINT AS n_questions,
       count(q.id) FILTER (WHERE q.ai_answer IS NULL)::BIGINT AS n_pending,
       count(q.id) FILTER (WHERE q.ai_answer IS NOT NULL)::BIGINT AS n_answered
FROM exam_papers p LEFT JOIN questions q ON q.paper_id = p.id
GROUP BY p.id, p.academic_year, p.code
