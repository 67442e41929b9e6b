-- Count and share of solved questions per category.
SELECT coalesce(category, 'Chưa phân loại') AS category, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM questions WHERE ai_answer IS NOT NULL GROUP BY 1
