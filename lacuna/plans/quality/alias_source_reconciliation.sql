WITH sources AS (
    SELECT entity, list(DISTINCT alias) AS delivered,
           ARRAY(SELECT text FROM item_aliases WHERE entity = s.entity AND language = 'en') AS kept
    FROM staged_aliases s
    WHERE entity <> 'entity' AND alias <> ''
    GROUP BY entity
)
SELECT entity, len(list_intersect(delivered, kept)) AS in_both,
       len(delivered) - in_both AS only_staged, len(kept) - in_both AS only_terms,
       CASE WHEN only_staged = 0 AND only_terms = 0 THEN 'same' WHEN in_both = 0 THEN 'disjoint' ELSE 'overlap' END
           AS status
FROM sources
