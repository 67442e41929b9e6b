-- Markdown documents whose folders name no registered paper.
WITH d AS (SELECT path, string_split(path, '/') AS s FROM exam_files WHERE ends_with(path, '.md'))
SELECT path, s[-3] AS academic_year, s[-2] AS code FROM d
WHERE NOT EXISTS (SELECT 1 FROM exam_papers p WHERE p.academic_year = d.s[-3] AND p.code = d.s[-2])
