WITH named AS (SELECT DISTINCT entity, lower(text) AS name FROM item_labels WHERE language = 'en'),
linked AS (SELECT entity, target FROM different_links UNION SELECT target, entity FROM different_links)
SELECT a.entity, a.name, count(*) AS namesakes, count(*) FILTER (k.entity IS NULL) AS unlinked
FROM named a
JOIN named b ON b.name = a.name AND b.entity <> a.entity
LEFT JOIN linked k ON k.entity = a.entity AND k.target = b.entity
GROUP BY a.entity, a.name
HAVING unlinked >= 1
