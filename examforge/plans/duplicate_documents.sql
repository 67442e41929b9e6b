-- Files byte-identical to another, in groups holding a Markdown document.
WITH f AS (SELECT path, content FROM exam_files WHERE length > 0),
g AS (SELECT content, count(*) AS n, min(path) FILTER (WHERE ends_with(path, '.md')) AS original
      FROM f GROUP BY content)
SELECT f.path, g.original, g.n::BIGINT AS n_copies
FROM f JOIN g ON f.content = g.content
WHERE g.n >= 2 AND g.original IS NOT NULL
