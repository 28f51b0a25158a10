WITH urls AS (
    SELECT row_number() OVER () AS row_no, page_id, part.path, part.query,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
          FROM pages)
), sites(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), patterns AS (
    SELECT pattern, '(?is)' || replace(replace(regexp_escape(pattern), '\*', '.*'), '\^', '(\A|[^a-z0-9]|\z)') AS regex
    FROM unnest(['/login^', '/signin^', '/signup^', '/wp-admin/', '/wp-login.php^', '/cart^', '/checkout^', '^sessionid=',
                 '^ads^', '^adserver^', '^spam^', '/click?*url=',
                 '^adult^*/', '^porn^', '^xxx^', '^casino^', '^bets^*/', '^betting^*/', '^pills^*/',
                 '/*.apk^', '/*.dmg^', '/*.exe^', '/*.torrent^']) AS unwanted(pattern)
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(sites.verdict, if(patterns.pattern IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, patterns.pattern, NULL) AS pattern
FROM urls
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns ON regexp_matches(host || path || query, regex)
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY length(site || prefix) DESC, length(patterns.pattern) DESC, patterns.pattern DESC
) = 1
