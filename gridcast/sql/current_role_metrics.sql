-- Name-keyed metrics of the three roles over the latest delivery of each play.
WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
), ok AS (
  SELECT *, CAST(year(game_date) AS INTEGER) AS Year FROM cur
  WHERE epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
), roles AS (
  SELECT 'rusher' AS role, rusher_player_name AS player, Year, epa, wpa FROM ok
  WHERE play_type = 'run' AND qb_scramble = 0
  UNION ALL
  SELECT 'receiver', receiver_player_name, Year, epa, wpa FROM ok
  WHERE play_type = 'pass' AND qb_scramble = 0
  UNION ALL
  SELECT 'passer', passer_player_name, Year, epa, wpa FROM ok
  WHERE play_type = 'pass'
)
SELECT role, player, Year,
       avg(epa) AS averageEpa, sum(epa) AS totalEpa,
       avg(wpa) AS averageWpa, sum(wpa) AS totalWpa,
       count(*) AS snaps
FROM roles
GROUP BY 1, 2, 3
