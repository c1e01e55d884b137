-- Rusher metrics over all records against metrics over current records, where they differ.
WITH kept AS (
  SELECT * FROM plays
  WHERE play_type = 'run' AND qb_scramble = 0
    AND epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
), cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
), cur_kept AS (
  SELECT * FROM cur
  WHERE play_type = 'run' AND qb_scramble = 0
    AND epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
), raw_m AS (
  SELECT rusher_player_name AS player, CAST(year(game_date) AS INTEGER) AS Year,
         count(*) AS snaps, sum(epa) AS total_epa
  FROM kept GROUP BY 1, 2
), cur_m AS (
  SELECT rusher_player_name AS player, CAST(year(game_date) AS INTEGER) AS Year,
         count(*) AS snaps, sum(epa) AS total_epa
  FROM cur_kept GROUP BY 1, 2
)
SELECT coalesce(r.player, c.player) AS player,
       coalesce(r.Year, c.Year) AS Year,
       coalesce(r.snaps, 0) AS raw_snaps,
       coalesce(c.snaps, 0) AS current_snaps,
       r.total_epa AS raw_total_epa,
       c.total_epa AS current_total_epa
FROM raw_m r FULL OUTER JOIN cur_m c
  ON r.player IS NOT DISTINCT FROM c.player AND r.Year IS NOT DISTINCT FROM c.Year
WHERE coalesce(r.snaps, 0) <> coalesce(c.snaps, 0)
   OR round(r.total_epa, 9) IS DISTINCT FROM round(c.total_epa, 9)
