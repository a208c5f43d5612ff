WITH split AS (
    SELECT line_no, CAST(split_part(line_text, chr(9), 1) AS BIGINT) AS example,
           [nullif(nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''), 'NA')
            FOR f IN regexp_extract_all(line_text, '\t("(?:[^"]|"")*"|[^"\t]*)', 1)] AS f
    FROM extract_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,18}(\t("([^"]|"")*"|[^"\t]*)){10}')
),
saved AS (
    SELECT line_no, example, f[1] AS entity, f[2] AS label, f[3] AS language, f[4] AS description,
           f[5] AS instance_of, f[6] AS instance_of_label, f[7] AS taxon_common_name, f[8] AS alias,
           f[9] AS group_item, f[10] AS group_label
    FROM split
),
shown AS (
    SELECT coalesce('<a href="https://kg.example/entity/' || entity || '">' || entity || '</a>', '') AS entity,
           CASE language WHEN 'en' THEN 'English' WHEN 'es' THEN 'Spanish' END AS language,
           label,
           coalesce(description, '—') AS description,
           concat(coalesce(instance_of_label, 'NA'), ' (',
                  '<a href="https://kg.example/entity/' || instance_of || '">' || instance_of || '</a>', ')')
               AS instance_of,
           CASE WHEN coalesce(group_item, group_label) IS NULL THEN '—'
                ELSE concat(coalesce(group_label, 'NA'), ' (',
                            '<a href="https://kg.example/entity/' || group_item || '">' || group_item || '</a>', ')')
           END AS group_item,
           line_no, coalesce(taxon_common_name, '—') AS name, alias
    FROM saved
),
gathered AS (
    SELECT entity, language, label, description, instance_of, group_item, list(name ORDER BY line_no) AS names,
           list(coalesce(alias, 'NA') ORDER BY line_no) AS entries, count(alias) AS n_aliases
    FROM shown
    GROUP BY ALL
)
SELECT * EXCLUDE (names, entries, n_aliases),
       array_to_string([name FOR name, i IN names IF list_position(names, name) = i], ', ') AS taxon_common_names,
       CASE n_aliases WHEN 0 THEN '—'
           ELSE '<ul style = "padding-left: 0;"><li>' || array_to_string(entries, '</li><li>') || '</li></ul>'
       END AS aliases
FROM gathered
