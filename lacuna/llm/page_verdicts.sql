WITH site_rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
no_prose(pattern) AS (
    VALUES ('*/login'), ('*/login?*'), ('*/cart/*'), ('*/checkout/*'), ('*/wp-admin/*'), ('*/*.exe'), ('*/*.zip')
),
parsed AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['host', 'path', 'tail']) AS parts,
           translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
),
fitted AS (
    SELECT page_id, host, parts.path AS path,
           (SELECT arg_max({'name': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
            FROM site_rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.parts.path, r.path)) AS site,
           (SELECT min(pattern) FROM no_prose
            WHERE p.host || p.parts.path || p.parts.tail ILIKE replace(pattern, '*', '%')) AS found
    FROM parsed p
)
SELECT page_id, host, path, site.name AS rule,
       coalesce(site.verdict, if(found IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, found, NULL) AS pattern
FROM fitted
