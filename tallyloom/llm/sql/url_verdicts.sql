WITH rules (host, path, verdict) AS (
    VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
urls AS (
    SELECT
        page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
)
SELECT
    urls.page_id,
    urls.host,
    urls.path,
    rules.host || rules.path AS rule,
    coalesce(rules.verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY urls.page_id ORDER BY length(rule) DESC) = 1
