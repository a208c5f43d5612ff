WITH checked AS (
    SELECT entity, language, term_type, text,
           unnest(['stray_space', 'odd_white_space', 'markup', 'mixed_scripts', 'separate_accent']) AS defect,
           unnest([text <> trim(text, ' ') OR contains(text, '  '),
                   text <> translate(text, chr(9) || chr(10) || chr(13) || chr(160), ''),
                   regexp_matches(text, '</?[A-Za-z]+>|&[a-z]+;'),
                   regexp_matches(text, '\p{Latin}[\p{Cyrillic}\p{Greek}]|[\p{Cyrillic}\p{Greek}]\p{Latin}'),
                   regexp_matches(text, '\p{Latin}[\x{300}-\x{36F}]')]) AS found
    FROM item_names
)
SELECT DISTINCT * EXCLUDE (found) FROM checked WHERE found
