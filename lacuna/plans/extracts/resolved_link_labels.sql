WITH best AS (
    SELECT * FROM item_labels
    WHERE language IN ('es', 'en')
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY language <> 'es', text) = 1
)
SELECT DISTINCT k.entity AS subject, k.property, k.value AS target,
       coalesce(s.text, k.entity) AS subject_label, s.language AS subject_language,
       coalesce(t.text, k.value) AS target_label, t.language AS target_language
FROM stated k
LEFT JOIN best s ON s.entity = k.entity
LEFT JOIN best t ON t.entity = k.value
WHERE k.value_type = 'item'
