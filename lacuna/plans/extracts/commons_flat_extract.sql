SELECT c.entity AS item, coalesce(own.text, c.entity) AS item_label, d.text AS description,
       g.target AS group_item, coalesce(gl.text, g.target) AS group_label,
       o.target AS different_from, coalesce(ol.text, o.target) AS different_from_label,
       (SELECT string_agg(text, ', ' ORDER BY text) FROM item_aliases
        WHERE entity = c.entity AND language = 'en') AS aliases
FROM all_commons c
LEFT JOIN english_label own ON own.entity = c.entity
LEFT JOIN item_descriptions d ON d.entity = c.entity AND d.language = 'en'
LEFT JOIN group_links g ON g.entity = c.entity
LEFT JOIN english_label gl ON gl.entity = g.target
LEFT JOIN different_links o ON o.entity = c.entity
LEFT JOIN english_label ol ON ol.entity = o.target
