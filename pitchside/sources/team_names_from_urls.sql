SELECT url, replace(replace(split_part(url, '/', -1), '-Stats', ''), '-', ' ') AS team
FROM (SELECT DISTINCT url FROM crawl_pages WHERE contains(url, '/squads/') AND NOT contains(url, '/matchlogs/'))
