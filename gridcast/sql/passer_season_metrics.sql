-- Play metrics per passer short name and calendar year.
SELECT passer_player_name AS player,
       CAST(year(game_date) AS INTEGER) AS Year,
       avg(epa) AS averageEpa, sum(epa) AS totalEpa,
       avg(wpa) AS averageWpa, sum(wpa) AS totalWpa,
       count(*) AS snaps
FROM plays
WHERE play_type = 'pass'
  AND epa IS NOT NULL AND NOT isnan(epa)
  AND wpa IS NOT NULL AND NOT isnan(wpa)
GROUP BY 1, 2
