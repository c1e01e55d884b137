-- Play metrics per role, player id and football season.
WITH ok AS (
  SELECT * FROM plays
  WHERE epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
), roles AS (
  SELECT 'rusher' AS role, rusher_player_id AS player_id, season, epa, wpa FROM ok
  WHERE play_type = 'run' AND qb_scramble = 0 AND rusher_player_id IS NOT NULL
  UNION ALL
  SELECT 'receiver', receiver_player_id, season, epa, wpa FROM ok
  WHERE play_type = 'pass' AND qb_scramble = 0 AND receiver_player_id IS NOT NULL
  UNION ALL
  SELECT 'passer', passer_player_id, season, epa, wpa FROM ok
  WHERE play_type = 'pass' AND passer_player_id IS NOT NULL
)
SELECT role, player_id, season,
       avg(epa) AS averageEpa, sum(epa) AS totalEpa,
       avg(wpa) AS averageWpa, sum(wpa) AS totalWpa,
       count(*) AS snaps
FROM roles
GROUP BY 1, 2, 3
