-- Headline evaluation numbers over solved questions.
WITH s AS (
    SELECT coalesce(category, 'Chưa phân loại') AS category,
           coalesce(ai_answer = correct_answer, false) AS ok
    FROM questions WHERE ai_answer IS NOT NULL
), a AS (
    SELECT count(*)::BIGINT AS total_solved,
           count(*) FILTER (WHERE category = 'Đại số')::BIGINT AS n_algebra,
           count(*) FILTER (WHERE category = 'Hình học')::BIGINT AS n_geometry,
           count(*) FILTER (WHERE ok)::BIGINT AS n_correct
    FROM s
)
SELECT *, CASE WHEN total_solved = 0 THEN 0.0 ELSE 100.0 * n_correct / total_solved END AS accuracy_pct,
       printf('%.1f%%', round(CASE WHEN total_solved = 0 THEN 0.0 ELSE 100.0 * n_correct / total_solved END, 1)) AS accuracy_label
FROM a
