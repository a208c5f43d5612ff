SELECT entity AS subject, target,
       CASE WHEN EXISTS (FROM entity_statements s
                         WHERE s.property = 'P1889' AND s.subject = k.target AND s.value = k.entity)
                THEN 'superseded'
            WHEN target NOT IN (SELECT s.subject FROM entity_statements s) THEN 'unknown_target'
            ELSE 'missing'
       END AS reason
FROM (SELECT entity, target FROM different_links EXCEPT SELECT target, entity FROM different_links) k
