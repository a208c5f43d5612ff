-- Builds the whole table anew for every day, and for a day before all edits.
WITH calendar AS (SELECT CAST(edited_at AS DATE) AS edit_date FROM term_edits UNION SELECT DATE '0001-01-01'),
versions AS (
    SELECT * FROM term_edits
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '0001-01-01' AS edited_at, 'insert' AS edit_kind FROM entity_terms WHERE term_language = 'en'
),
states AS (
    SELECT * FROM calendar JOIN versions ON CAST(edited_at AS DATE) <= edit_date
    QUALIFY row_number() OVER (PARTITION BY edit_date, term_row_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
counted AS (
    SELECT edit_date, term_type, count(DISTINCT term_full_entity_id) AS items
    FROM (SELECT edit_date, unnest(['label', 'description', 'alias']) AS term_type FROM calendar)
    LEFT JOIN (SELECT * FROM states
               WHERE edit_kind <> 'delete' AND term_entity_type = 'item' AND term_language = 'en' AND term_text <> '')
        USING (edit_date, term_type)
    GROUP BY edit_date, term_type
)
SELECT *, items - lag(items) OVER (PARTITION BY term_type ORDER BY edit_date) AS net_change
FROM counted
QUALIFY net_change IS NOT NULL
