-- Typed options map and figure list per question, with a flag for text of the wrong shape.
WITH d AS (
    SELECT id, options, image_urls,
           CASE WHEN json_valid(options) AND json_type(options::JSON) = 'OBJECT'
                THEN TRY_CAST(options::JSON AS MAP(VARCHAR, VARCHAR)) END AS options_map,
           CASE WHEN json_valid(image_urls) AND json_type(image_urls::JSON) = 'ARRAY'
                THEN TRY_CAST(image_urls::JSON AS VARCHAR[]) END AS image_list
    FROM questions
)
SELECT id, options_map, image_list,
       (options IS NOT NULL AND options_map IS NULL) OR (image_urls IS NOT NULL AND image_list IS NULL) AS bad_json
FROM d
