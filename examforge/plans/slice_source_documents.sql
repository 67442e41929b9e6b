-- Pages of each valid slice, renumbered from 1.
WITH m AS (SELECT DISTINCT * FROM slice_manifest WHERE start_page >= 1),
p AS (SELECT DISTINCT source_id, page_no, content FROM source_pages)
SELECT m.slice_id, m.source_id, p.page_no, p.page_no - m.start_page + 1 AS slice_page, p.content
FROM m JOIN p ON p.source_id = m.source_id AND p.page_no BETWEEN m.start_page AND m.end_page
