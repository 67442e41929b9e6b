-- Letter frequencies among keys and model answers of solved questions.
WITH s AS (SELECT correct_answer, ai_answer FROM questions WHERE ai_answer IS NOT NULL),
letters AS (SELECT correct_answer AS letter FROM s WHERE correct_answer IS NOT NULL
            UNION SELECT ai_answer FROM s)
SELECT l.letter,
       (SELECT count(*) FROM s WHERE s.correct_answer = l.letter)::BIGINT AS n_key,
       (SELECT count(*) FROM s WHERE s.ai_answer = l.letter)::BIGINT AS n_model,
       (SELECT count(*) FROM s WHERE s.ai_answer = l.letter AND s.correct_answer = l.letter)::BIGINT AS n_correct_model
FROM letters l
