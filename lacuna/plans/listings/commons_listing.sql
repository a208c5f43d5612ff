SELECT row_number() OVER (ORDER BY item DESC) AS position, item,
       coalesce(label, 'NA') || ' ('
           || '<a href="https://kg.example/entity/' || item || '">' || item || '</a>' || ')' AS item_shown,
       coalesce(description, '—') AS description,
       CASE len(aliases) WHEN 0 THEN '—' WHEN 1 THEN aliases[1]
           ELSE '<ul style = "padding-left: 0;"><li>' || array_to_string(aliases, '</li><li>') || '</li></ul>'
       END AS aliases,
       CASE len("groups") WHEN 0 THEN '—' ELSE '<table>' || array_to_string(
           ['<tr><td>' || '<a href="https://kg.example/entity/' || r.item || '">' || r.item || '</a>'
                || '</td><td>' || r.label || '</td></tr>' FOR r IN "groups"], '') || '</table>'
       END AS "groups",
       CASE len(different_from) WHEN 0 THEN '—' ELSE '<table>' || array_to_string(
           ['<tr><td>' || '<a href="https://kg.example/entity/' || r.item || '">' || r.item || '</a>'
                || '</td><td>' || r.label || '</td></tr>' FOR r IN different_from], '') || '</table>'
       END AS different_from
FROM commons_values
