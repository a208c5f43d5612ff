SELECT row_number() OVER (ORDER BY entity DESC) AS position, entity,
       coalesce(labels[1], '—') || ' ('
           || '<a href="https://kg.example/entity/' || entity || '">' || entity || '</a>' || ')' AS item_shown,
       coalesce(description, '—') AS description,
       CASE len(aliases) WHEN 0 THEN '—' WHEN 1 THEN aliases[1]
           ELSE '<ul style = "padding-left: 0;"><li>' || array_to_string(aliases, '</li><li>') || '</li></ul>'
       END AS aliases,
       CASE len(common_names) WHEN 0 THEN '—' WHEN 1 THEN common_names[1]
           ELSE '<ul style = "padding-left: 0;"><li>' || array_to_string(common_names, '</li><li>') || '</li></ul>'
       END AS common_names
FROM taxon_values
WHERE len(aliases) > 0 OR len(common_names) > 0
