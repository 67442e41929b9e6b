-- Declared against present question numbers per paper.
WITH st AS (
    SELECT paper_id, count(*)::BIGINT AS n_questions, max(question_number) AS max_number,
           list(question_number) AS nums
    FROM questions WHERE paper_id IS NOT NULL GROUP BY paper_id
)
SELECT p.id AS paper_id, p.total_questions, coalesce(st.n_questions, 0)::BIGINT AS n_questions, st.max_number,
       coalesce((SELECT list(n ORDER BY n) FROM range(1, coalesce(greatest(p.total_questions, st.max_number), 0) + 1) t(n)
                 WHERE st.nums IS NULL OR NOT list_contains(st.nums, n::INT)), []::INT[])::INT[] AS missing
FROM exam_papers p LEFT JOIN st ON st.paper_id = p.id
