WITH refs AS (SELECT DISTINCT document_ref FROM saved_turns),
l AS (
  SELECT document_ref, count(*)::BIGINT AS copies, list_sort(list_distinct(list(reason))) AS reasons
  FROM drop_list GROUP BY document_ref
)
SELECT l.document_ref, l.copies, l.reasons,
       CASE WHEN e.document_ref IS NOT NULL THEN 'matched'
            WHEN n.document_ref IS NOT NULL THEN 'near_match'
            ELSE 'unmatched' END AS status,
       CASE WHEN e.document_ref IS NULL THEN n.document_ref END AS near_ref
FROM l
LEFT JOIN refs e ON e.document_ref = l.document_ref
LEFT JOIN refs n ON n.document_ref = lower(trim(l.document_ref))
