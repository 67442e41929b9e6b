-- Accuracy per paper id (NULL is one group) with the paper's year and code.
WITH g AS (
    SELECT paper_id, count(*)::BIGINT AS total_solved,
           count(*) FILTER (WHERE coalesce(ai_answer = correct_answer, false))::BIGINT AS n_correct
    FROM questions WHERE ai_answer IS NOT NULL GROUP BY paper_id
)
SELECT g.paper_id, p.academic_year, p.code, g.total_solved, g.n_correct,
       100.0 * g.n_correct / g.total_solved AS accuracy_pct
FROM g LEFT JOIN exam_papers p ON p.id = g.paper_id
