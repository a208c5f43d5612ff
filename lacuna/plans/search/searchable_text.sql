SELECT entity, list(text ORDER BY text) AS texts, CAST(count(*) AS INTEGER) AS n_texts
FROM (SELECT entity, text FROM item_terms WHERE language = 'en' AND term_type IN ('label', 'description', 'alias')
      UNION
      SELECT subject, value FROM entity_statements
      WHERE value_type IN ('string', 'external-id') AND value <> '' AND coalesce(language, 'en') = 'en')
GROUP BY entity
