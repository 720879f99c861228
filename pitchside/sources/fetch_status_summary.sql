SELECT CASE WHEN contains(url, '/matchlogs/all_comps/shooting/') THEN 'shooting'
            WHEN contains(url, '/en/comps/') THEN 'season'
            WHEN contains(url, '/squads/') THEN 'team'
            ELSE 'other' END AS kind,
    status, CAST(count(*) AS BIGINT) AS fetches, CAST(count(DISTINCT url) AS BIGINT) AS urls
FROM crawl_pages GROUP BY ALL
