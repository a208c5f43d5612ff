SELECT target, count(*) AS linking_items, rank() OVER (ORDER BY count(*) DESC) AS priority
FROM (SELECT entity, value AS target FROM stated WHERE value_type = 'item' UNION SELECT * FROM group_links)
WHERE target NOT IN (SELECT entity FROM english_label)
GROUP BY target
