WITH flat AS (
    SELECT * REPLACE (regexp_extract(item, 'Q[0-9]+$') AS item,
                      regexp_extract(group_item, 'Q[0-9]+$') AS group_item,
                      regexp_extract(different_from, 'Q[0-9]+$') AS different_from)
    FROM commons_bindings
)
SELECT item,
       min(item_label) FILTER (item_label <> '' AND NOT regexp_matches(item_label, '^Q[0-9]')) AS label,
       min(nullif(item_desc, '')) AS description,
       list_sort([p FOR p IN list_distinct(flatten(list(string_split(aliases, ', ')))) IF p <> '']) AS aliases,
       list_sort(ARRAY(SELECT {'item': g.group_item, 'label': min(nullif(g.group_label, ''))}
                       FROM flat g WHERE g.item = f.item AND g.group_item <> ''
                       GROUP BY g.group_item)) AS "groups",
       list_sort(ARRAY(SELECT {'item': d.different_from, 'label': min(nullif(d.different_from_label, ''))}
                       FROM flat d WHERE d.item = f.item AND d.different_from <> ''
                       GROUP BY d.different_from)) AS different_from
FROM flat f
WHERE item <> ''
GROUP BY item
