WITH RECURSIVE belongs AS (
    SELECT entity, class_id FROM memberships
    UNION
    SELECT b.entity, s.value FROM belongs b JOIN stated s ON s.entity = b.class_id AND s.property = 'P7001'
)
SELECT class_id, (SELECT count(*) FROM memberships WHERE class_id = b.class_id) AS direct_members,
       count(*) AS all_members, count(text) AS labelled_members
FROM belongs b LEFT JOIN english_label USING (entity)
GROUP BY class_id
