-- Top-ranked rows whose short name finds no play metrics of their position that year.
WITH t AS (
  SELECT *, regexp_replace(Name, '^\s+|\s+$', '', 'g') AS tname FROM season_totals
  WHERE FantPos IN ('RB', 'WR', 'QB') AND PosRank IS NOT NULL AND PosRank <= 75
), k AS (
  SELECT *, replace(substr(tname, 1, 1) || ' '
               || coalesce(nullif(regexp_extract(tname, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'),
               '  ', '.') AS joinname
  FROM t
), ok AS (
  SELECT *, CAST(year(game_date) AS INTEGER) AS yr FROM plays
  WHERE epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
), found AS (
  SELECT DISTINCT 'RB' AS FantPos, rusher_player_name AS player, yr FROM ok
  WHERE play_type = 'run' AND qb_scramble = 0
  UNION ALL
  SELECT DISTINCT 'WR', receiver_player_name, yr FROM ok
  WHERE play_type = 'pass' AND qb_scramble = 0
  UNION ALL
  SELECT DISTINCT 'QB', passer_player_name, yr FROM ok
  WHERE play_type = 'pass'
)
SELECT tname AS Name, Year, FantPos, PosRank, joinname, source_file, source_row
FROM k
WHERE NOT EXISTS (
  SELECT 1 FROM found f WHERE f.FantPos = k.FantPos AND f.player = k.joinname AND f.yr = k.Year
)
