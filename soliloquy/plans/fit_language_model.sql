WITH u AS (SELECT sample_id, lower(trim(lang)) AS language FROM langid_samples
  WHERE text IS NOT NULL AND regexp_matches(text, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]') AND lower(trim(lang)) IN ('es', 'en', 'fr', 'pt', 'it'))
SELECT language, CAST(sum(CASE WHEN sample_id % 5 <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS training_rows,
       CAST(sum(CASE WHEN sample_id % 5 = 0 THEN 1 ELSE 0 END) AS BIGINT) AS held_out_rows
FROM u GROUP BY language HAVING sum(CASE WHEN sample_id % 5 <> 0 THEN 1 ELSE 0 END) > 0
