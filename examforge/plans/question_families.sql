-- Questions that differ only in their numbers, with the model's accuracy.
SELECT trim(regexp_replace(regexp_replace(question_content, '[0-9]+', '#', 'g'), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS family,
       min(id) AS first_id, count(*) AS n_questions, count(DISTINCT paper_id) AS n_papers, count(ai_answer) AS n_solved,
       count(*) FILTER (WHERE ai_answer = correct_answer) AS n_correct,
       100.0 * count(*) FILTER (WHERE ai_answer = correct_answer) / nullif(count(ai_answer), 0) AS accuracy_pct
FROM questions GROUP BY 1
