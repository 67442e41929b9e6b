-- Questions with no paper or an unknown paper.
SELECT q.id, q.paper_id, q.question_number,
       CASE WHEN q.paper_id IS NULL THEN 'null_paper' ELSE 'unknown_paper' END AS reason
FROM questions q
WHERE q.paper_id IS NULL OR NOT EXISTS (SELECT 1 FROM exam_papers p WHERE p.id = q.paper_id)
