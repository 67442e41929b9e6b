-- The bank joined to its papers, as published by year (maps and lists as JSON-decoded values).
SELECT q.id, q.paper_id, p.academic_year, p.code, q.question_number, q.question_content,
       CASE WHEN json_valid(q.options) AND json_type(q.options::JSON) = 'OBJECT'
            THEN TRY_CAST(q.options::JSON AS MAP(VARCHAR, VARCHAR)) END AS options, q.correct_answer, q.ai_answer,
       q.answer_explanation, q.difficulty_level, q.category,
       CASE WHEN json_valid(q.image_urls) AND json_type(q.image_urls::JSON) = 'ARRAY'
            THEN TRY_CAST(q.image_urls::JSON AS VARCHAR[]) END AS image_urls
FROM questions q JOIN exam_papers p ON p.id = q.paper_id
