-- Registered papers whose <year>/<code>/<code>.md file is gone, with their question counts.
SELECT p.id AS paper_id, p.academic_year, p.code,
       (SELECT count(*) FROM questions q WHERE q.paper_id = p.id)::BIGINT AS n_questions_deleted
FROM exam_papers p
WHERE p.academic_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM exam_files f
                  WHERE ends_with(f.path, '/' || p.academic_year || '/' || p.code || '/' || p.code || '.md'))
