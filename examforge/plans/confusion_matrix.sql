-- Key letter against model letter over solved questions with a key.
SELECT correct_answer, ai_answer, count(*)::BIGINT AS n
FROM questions WHERE ai_answer IS NOT NULL AND correct_answer IS NOT NULL
GROUP BY 1, 2
