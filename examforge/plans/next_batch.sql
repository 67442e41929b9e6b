-- The ten pending questions with the smallest ids.
SELECT q.id, q.question_number, q.question_content, q.options, q.image_urls, p.academic_year, p.code
FROM questions q JOIN exam_papers p ON p.id = q.paper_id
WHERE q.ai_answer IS NULL
ORDER BY q.id LIMIT 10
