-- The latest delivery of every play_uid.
SELECT play_uid, game_id, game_date, season, play_type, qb_scramble, epa, wpa,
       passer_player_name, rusher_player_name, receiver_player_name, ingested_at
FROM plays
QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
