-- Every solved question graded against its key.
SELECT id, paper_id, question_number,
       coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level,
       coalesce(category, 'Chưa phân loại') AS category,
       correct_answer, ai_answer,
       coalesce(ai_answer = correct_answer, false) AS is_correct,
       CASE WHEN coalesce(ai_answer = correct_answer, false) THEN 'Đúng' ELSE 'Sai' END AS is_correct_str
FROM questions WHERE ai_answer IS NOT NULL
