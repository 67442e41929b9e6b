-- Solved questions per difficulty level with the display rank.
SELECT coalesce(difficulty_level, 'Chưa phân loại') AS difficulty_level, count(*)::BIGINT AS n,
       CASE coalesce(difficulty_level, 'Chưa phân loại')
            WHEN 'Dễ' THEN 1 WHEN 'Trung bình' THEN 2 WHEN 'Khó' THEN 3 WHEN 'Rất khó' THEN 4 END AS level_rank
FROM questions WHERE ai_answer IS NOT NULL GROUP BY 1
