WITH members AS (
    SELECT class_id, CAST(count(DISTINCT language) AS INTEGER) AS n_languages
    FROM memberships LEFT JOIN item_labels USING (entity)
    WHERE class_id IN ('Q16521', 'Q55983715')
    GROUP BY class_id, entity
)
SELECT DISTINCT class_id, n_languages,
       count(*) OVER (PARTITION BY class_id, n_languages) AS items,
       count(*) OVER (PARTITION BY class_id ORDER BY n_languages DESC) AS items_at_least,
       cume_dist() OVER (PARTITION BY class_id ORDER BY n_languages DESC) AS share_at_least
FROM members
