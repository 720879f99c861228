WITH league AS (
  SELECT m.* FROM match_log m JOIN leagues l ON m.league_id = l.league_id AND m.comp = l.league_name
  QUALIFY row_number() OVER (PARTITION BY m.league_id, m.team, m.date
                             ORDER BY m.scraped_at DESC, m.row_index DESC, m.result DESC NULLS LAST, m.gf DESC NULLS LAST, m.ga DESC NULLS LAST, m.season DESC) = 1
), sums AS (
  SELECT league_id, season, team, count(*) FILTER (result IN ('W', 'D', 'L')) AS played,
         3 * count(*) FILTER (result = 'W') + count(*) FILTER (result = 'D') AS points,
         coalesce(sum(gf) FILTER (isfinite(gf)), 0) AS goals_for, coalesce(sum(ga) FILTER (isfinite(ga)), 0) AS goals_against
  FROM league GROUP BY ALL
)
SELECT league_id, season, team, played, points, goals_for, goals_against, goals_for - goals_against AS goal_difference,
       rank() OVER (PARTITION BY league_id, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)::int AS rank
FROM sums
