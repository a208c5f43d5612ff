WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY property) AS holders FROM (SELECT DISTINCT entity, property FROM stated)
),
rules AS (
    SELECT a.property AS because_of, b.property AS suggested_property, count(*) AS support,
           support / a.holders AS confidence
    FROM held a JOIN held b ON b.entity = a.entity AND b.property <> a.property
    GROUP BY a.property, b.property, a.holders
    HAVING support >= 10 AND 10 * support >= 7 * a.holders
)
SELECT entity, suggested_property, because_of, support, confidence
FROM held h JOIN rules ON because_of = property
WHERE NOT EXISTS (FROM held o WHERE o.entity = h.entity AND o.property = suggested_property)
QUALIFY row_number() OVER (PARTITION BY entity, suggested_property ORDER BY confidence DESC, because_of) = 1
