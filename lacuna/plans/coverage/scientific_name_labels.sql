WITH scientific AS (SELECT entity, lower(value) AS name FROM stated WHERE property = 'P7004' AND value <> ''),
compared AS (
    SELECT language, entity IN (SELECT entity FROM scientific) AS named,
           bool_and(EXISTS (FROM scientific s WHERE s.entity = l.entity AND s.name = lower(l.text))) AS repeats
    FROM item_labels l JOIN all_taxons USING (entity)
    GROUP BY entity, language
)
SELECT language, count(*) AS labelled, count(*) FILTER (NOT named) AS no_scientific_name,
       count(*) FILTER (repeats) AS only_scientific, count(*) FILTER (named AND NOT repeats) AS own_label
FROM compared
GROUP BY language
