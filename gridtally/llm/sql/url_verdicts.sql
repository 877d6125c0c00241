WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), sites(host) AS (
    VALUES ('ads-track.example.com'), ('adult-x.example.com'), ('casino-win.example.net'),
        ('cheap-pills.example.com'), ('cheap-pills.example.net'), ('free-bets.example.net'), ('spam-farm.example.org')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(sites.host IS NULL, 'allow', 'block')) AS verdict,
    if(rules.host IS NULL, sites.host, NULL) AS blocked_site
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
LEFT JOIN sites ON ends_with('.' || urls.host, '.' || sites.host)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
