-- Slice manifest against source pages, per source.
WITH p AS (SELECT DISTINCT source_id, page_no FROM source_pages),
last AS (SELECT source_id, max(page_no) AS last_page FROM p GROUP BY source_id),
v AS (SELECT * FROM slice_manifest WHERE start_page >= 1 AND start_page <= end_page),
cov AS (SELECT p.source_id, p.page_no, count(v.slice_id) AS n
        FROM p LEFT JOIN v ON v.source_id = p.source_id AND p.page_no BETWEEN v.start_page AND v.end_page
        GROUP BY p.source_id, p.page_no)
SELECT c.source_id, count(*)::BIGINT AS n_pages,
       count(*) FILTER (WHERE c.n = 0)::BIGINT AS n_uncovered,
       count(*) FILTER (WHERE c.n >= 2)::BIGINT AS n_shared,
       (SELECT count(*) FROM slice_manifest m WHERE m.source_id = c.source_id)::BIGINT AS n_slices,
       (SELECT count(*) FROM slice_manifest m WHERE m.source_id = c.source_id
          AND (m.start_page < 1 OR m.start_page > m.end_page))::BIGINT AS n_invalid,
       (SELECT count(*) FROM v, last WHERE v.source_id = c.source_id AND last.source_id = c.source_id
          AND v.end_page > last.last_page)::BIGINT AS n_overrun
FROM cov c GROUP BY c.source_id
