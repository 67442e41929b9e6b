-- Right and wrong counts over solved questions.
SELECT CASE WHEN coalesce(ai_answer = correct_answer, false) THEN 'Đúng' ELSE 'Sai' END AS is_correct_str,
       count(*)::BIGINT AS n
FROM questions WHERE ai_answer IS NOT NULL GROUP BY 1
