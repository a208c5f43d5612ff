WITH holders AS (
    SELECT entity, name, bool_or(term_type = 'label') AS is_label,
           max(CASE WHEN NOT isnan(term_weight) THEN term_weight ELSE 0 END) AS weight
    FROM item_names
    WHERE language = 'en'
    GROUP BY entity, name
)
SELECT entity, name, count(*) OVER (PARTITION BY name) - 1 AS rivals,
       row_number() OVER (PARTITION BY name ORDER BY weight DESC, entity) AS place, place <= 10 AS in_top_ten
FROM holders
QUALIFY is_label
