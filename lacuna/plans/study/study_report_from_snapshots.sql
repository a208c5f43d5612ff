WITH combined AS (
    SELECT 'taxon_completeness_combinations' AS report_table, * FROM ${taxon_completeness_combinations}
    UNION ALL BY NAME
    SELECT 'taxon_missingness_combinations' AS report_table, * FROM ${taxon_missingness_combinations}
    UNION ALL BY NAME
    SELECT 'commons_combinations_by_richness' AS report_table, * FROM ${commons_combinations_by_richness}
),
listed AS (
    SELECT 'taxon_listing' AS report_table, entity, [item_shown, description, aliases, common_names] AS cells
    FROM ${taxon_listing}
    UNION ALL
    SELECT 'commons_listing', item, [item_shown, description, aliases, "groups", different_from]
    FROM ${commons_listing}
)
SELECT report_table, fields AS entry, CAST(position AS BIGINT) AS position, items, total, prop,
       CAST(NULL AS VARCHAR[]) AS cells
FROM combined
UNION ALL
SELECT 'commons_field_rates', field, position, with_value, total, prop, NULL FROM ${commons_field_rates}
UNION ALL
SELECT 'taxon_field_completeness', field, NULL, with_value, total, with_prop, NULL FROM ${taxon_field_completeness}
UNION ALL
SELECT 'taxon_population_coverage', unnest(['sampled', 'with_alias', 'with_common_name']), NULL,
       unnest([sampled, with_alias, with_common_name]), taxons,
       unnest([sampled_prop, alias_prop, common_name_prop]), NULL
FROM ${taxon_population_coverage}
UNION ALL
SELECT report_table, entity, row_number() OVER (PARTITION BY report_table ORDER BY entity DESC), NULL, NULL, NULL, cells
FROM listed
WHERE entity IN (SELECT entity FROM review_list)
