SELECT DISTINCT ON (update_id) * FROM match_updates
