WITH
-- Terms that give a known item a text in some language, with repeats.
item_terms AS (
    SELECT term_full_entity_id AS entity, term_language AS language, term_type, term_text AS text,
           term_row_id, term_weight
    FROM entity_terms
    WHERE term_entity_type = 'item' AND term_full_entity_id IS NOT NULL
      AND term_language IS NOT NULL AND term_text <> ''
),
item_labels AS (SELECT DISTINCT entity, language, text FROM item_terms WHERE term_type = 'label'),
item_descriptions AS (SELECT DISTINCT entity, language, text FROM item_terms WHERE term_type = 'description'),
item_aliases AS (SELECT DISTINCT entity, language, text FROM item_terms WHERE term_type = 'alias'),
item_names AS (SELECT *, lower(text) AS name FROM item_terms WHERE term_type IN ('label', 'alias')),
readable_labels AS (SELECT * FROM item_labels WHERE NOT regexp_matches(text, '^Q[0-9]')),
english_label AS (SELECT entity, min(text) AS text FROM item_labels WHERE language = 'en' GROUP BY entity),

-- Statements that a direct lookup sees.
stated AS (
    SELECT DISTINCT subject AS entity, property, value, value_type, language
    FROM entity_statements
    WHERE best_rank AND value IS NOT NULL
),
memberships AS (SELECT DISTINCT entity, value AS class_id FROM stated WHERE property = 'P31'),
all_taxons AS (SELECT entity FROM memberships WHERE class_id = 'Q16521'),
all_commons AS (SELECT entity FROM memberships WHERE class_id = 'Q55983715'),
stated_names AS (
    SELECT DISTINCT entity, language, value AS text
    FROM stated
    WHERE property = 'P1843' AND value <> '' AND language IS NOT NULL
),
different_links AS (SELECT DISTINCT entity, value AS target FROM stated WHERE property = 'P1889'),
parent_links AS (SELECT DISTINCT entity, value AS target FROM stated WHERE property = 'P7002'),
group_links AS (
    SELECT DISTINCT s.subject AS entity, q.value AS target
    FROM entity_statements s
    JOIN statement_qualifiers q USING (statement_id)
    WHERE s.property = 'P31' AND q.property = 'P642' AND q.value IS NOT NULL
),

-- The English values of every taxon, and which of them it has.
taxon_values AS (
    SELECT entity,
           (SELECT min(text) FROM item_descriptions WHERE entity = t.entity AND language = 'en') AS description,
           ARRAY(SELECT text FROM item_labels WHERE entity = t.entity AND language = 'en' ORDER BY text) AS labels,
           ARRAY(SELECT text FROM item_aliases WHERE entity = t.entity AND language = 'en' ORDER BY text) AS aliases,
           ARRAY(SELECT text FROM stated_names WHERE entity = t.entity AND language = 'en' ORDER BY text)
               AS common_names
    FROM all_taxons t
),
taxon_flags AS (
    SELECT entity, len(labels) > 0 AS has_label, description IS NOT NULL AS has_description,
           len(aliases) > 0 AS has_alias, len(common_names) > 0 AS has_common_name,
           has_alias OR has_common_name AS in_sample
    FROM taxon_values
),
taxon_fields AS (
    SELECT entity, in_sample,
           unnest(['alias(es)', 'description', 'label', 'taxon common name(s)']) AS field,
           unnest([has_alias, has_description, has_label, has_common_name]) AS present
    FROM taxon_flags
),

-- The same for every commons item.
commons_values AS (
    SELECT entity AS item,
           (SELECT min(text) FROM readable_labels WHERE entity = c.entity AND language = 'en') AS label,
           (SELECT min(text) FROM item_descriptions WHERE entity = c.entity AND language = 'en') AS description,
           ARRAY(SELECT text FROM item_aliases WHERE entity = c.entity AND language = 'en' ORDER BY text) AS aliases,
           list_sort(ARRAY(SELECT {'item': g.target, 'label': coalesce(l.text, g.target)}
                           FROM group_links g LEFT JOIN english_label l ON l.entity = g.target
                           WHERE g.entity = c.entity)) AS "groups",
           list_sort(ARRAY(SELECT {'item': d.target, 'label': coalesce(l.text, d.target)}
                           FROM different_links d LEFT JOIN english_label l ON l.entity = d.target
                           WHERE d.entity = c.entity)) AS different_from
    FROM all_commons c
),
commons_flags AS (
    SELECT item, label IS NOT NULL AS has_label, description IS NOT NULL AS has_description,
           len(aliases) > 0 AS has_alias, len("groups") > 0 AS has_group,
           len(different_from) > 0 AS has_different_from
    FROM commons_values
),
commons_report_fields(position, section, field) AS (
    VALUES (1, 'Indexed for search as text', 'label'),
           (2, 'Indexed for search as text', 'description'),
           (3, 'Indexed for search as text', 'alias(es)'),
           (4, 'Indexed for search as statement_keywords', 'at least one "of" qualifier'),
           (5, 'Indexed for search as statement_keywords', 'at least one "different from" statement')
)
