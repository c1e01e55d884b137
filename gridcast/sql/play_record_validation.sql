-- Play records breaking a rule, with the first rule broken.
WITH tagged AS (
  SELECT p.play_uid, p.ingested_at,
    CASE
      WHEN p.play_type IS NULL THEN 'no_play_type'
      WHEN p.epa IS NULL OR isnan(p.epa) THEN 'bad_epa'
      WHEN p.wpa IS NULL OR isnan(p.wpa) THEN 'bad_wpa'
      WHEN p.game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
        OR p.game_id IS NULL THEN 'unknown_game'
      WHEN p.posteam IS NULL OR p.defteam IS NULL
        OR p.posteam NOT IN (SELECT team_abbr FROM teams WHERE team_abbr IS NOT NULL)
        OR p.defteam NOT IN (SELECT team_abbr FROM teams WHERE team_abbr IS NOT NULL)
        THEN 'unknown_team'
      WHEN (p.passer_player_name IS NOT NULL AND p.passer_player_id IS NULL)
        OR (p.rusher_player_name IS NOT NULL AND p.rusher_player_id IS NULL)
        OR (p.receiver_player_name IS NOT NULL AND p.receiver_player_id IS NULL)
        THEN 'name_without_id'
      WHEN (p.passer_player_id IS NOT NULL AND p.passer_player_name IS NULL)
        OR (p.rusher_player_id IS NOT NULL AND p.rusher_player_name IS NULL)
        OR (p.receiver_player_id IS NOT NULL AND p.receiver_player_name IS NULL)
        THEN 'id_without_name'
    END AS reason
  FROM plays p
)
SELECT play_uid, ingested_at, reason FROM tagged WHERE reason IS NOT NULL
