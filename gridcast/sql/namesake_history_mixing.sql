-- Name-keyed feature rows of every modelled position whose previous qualifying season
-- belongs to another player id: namesakes sharing one lag history.
WITH s AS (
  SELECT * REPLACE (regexp_replace(Name, '^\s+|\s+$', '', 'g') AS Name) FROM season_totals
  WHERE FantPos IN ('RB', 'WR', 'QB') AND PosRank IS NOT NULL AND PosRank <= 75
), k AS (
  SELECT *,
         replace(substr(Name, 1, 1) || ' ' || coalesce(nullif(regexp_extract(Name, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'), '  ', '.') AS joinname,
         CASE FantPos WHEN 'RB' THEN 'rusher' WHEN 'WR' THEN 'receiver' ELSE 'passer' END AS role
  FROM s
), p AS (
  SELECT 'rusher' AS role, rusher_player_name AS player, game_date, epa, wpa FROM plays
  WHERE play_type = 'run' AND qb_scramble = 0
  UNION ALL
  SELECT 'receiver', receiver_player_name, game_date, epa, wpa FROM plays
  WHERE play_type = 'pass' AND qb_scramble = 0
  UNION ALL
  SELECT 'passer', passer_player_name, game_date, epa, wpa FROM plays
  WHERE play_type = 'pass'
), m AS (
  SELECT role, player, CAST(year(game_date) AS INTEGER) AS yr, avg(wpa) AS averageWpa
  FROM p
  WHERE epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
  GROUP BY 1, 2, 3
), j AS (
  SELECT k.*, m.averageWpa
  FROM k LEFT JOIN m ON m.role = k.role AND m.player = k.joinname AND m.yr = k.Year
), l AS (
  SELECT *,
         lag(averageWpa) OVER w AS prev_year_averageWpa,
         lag(player_id) OVER w AS previous_player_id,
         lag(Year) OVER w AS previous_year
  FROM j
  WINDOW w AS (PARTITION BY FantPos, Name ORDER BY Year, source_file, source_row)
)
SELECT FantPos, Name, Year, player_id, previous_player_id,
       CAST(previous_year AS INTEGER) AS previous_year
FROM l
WHERE prev_year_averageWpa IS NOT NULL AND previous_player_id <> player_id
