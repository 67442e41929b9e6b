-- Row-level listing of solved questions with the verdict label.
SELECT id, question_number,
       coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level,
       coalesce(category, 'Chưa phân loại') AS category,
       correct_answer, ai_answer, question_content, answer_explanation, prompt,
       CASE WHEN coalesce(ai_answer = correct_answer, false) THEN 'Đúng' ELSE 'Sai' END AS is_correct_str
FROM questions WHERE ai_answer IS NOT NULL
