-- QB projection features: previous qualifying season's statistics and play metrics,
-- play metrics linked by short name and calendar year.
WITH s AS (
  SELECT * REPLACE (regexp_replace(Name, '^\s+|\s+$', '', 'g') AS Name) FROM season_totals
  WHERE FantPos = 'QB' AND PosRank IS NOT NULL AND PosRank <= 75
), k AS (
  SELECT *, replace(substr(Name, 1, 1) || ' ' || coalesce(nullif(regexp_extract(Name, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'), '  ', '.') AS joinname FROM s
), m AS (
  SELECT passer_player_name AS player, CAST(year(game_date) AS INTEGER) AS yr,
         avg(epa) AS averageEpa, sum(epa) AS totalEpa, avg(wpa) AS averageWpa,
         sum(wpa) AS totalWpa, count(*) AS snaps
  FROM plays
  WHERE play_type = 'pass'
    AND epa IS NOT NULL AND NOT isnan(epa) AND wpa IS NOT NULL AND NOT isnan(wpa)
  GROUP BY 1, 2
), j AS (
  SELECT k.*, m.averageEpa, m.totalEpa, m.averageWpa, m.totalWpa, m.snaps
  FROM k LEFT JOIN m ON m.player = k.joinname AND m.yr = k.Year
), l AS (
  SELECT *,
         lag(PPRPG) OVER w AS prev_year_PPRPG,
         lag(PosRank) OVER w AS prev_year_rank,
         lag(G) OVER w AS prev_year_G,
         lag(GS) OVER w AS prev_year_GS,
         lag(RushingAtt) OVER w AS prev_year_Rushingatt,
         lag(RushingTD) OVER w AS prev_year_RushingTD,
         lag(PassingCmp) OVER w AS prev_year_PassingCmp,
         lag(PassingAtt) OVER w AS prev_year_PassingAtt,
         lag(PassingYds) OVER w AS prev_year_PassingYds,
         lag(PassingTD) OVER w AS prev_year_PassingTD,
         lag(averageEpa) OVER w AS prev_year_averageEpa,
         lag(totalEpa) OVER w AS prev_year_totalEpa,
         lag(averageWpa) OVER w AS prev_year_averageWpa,
         lag(totalWpa) OVER w AS prev_year_totalWpa,
         lag(snaps) OVER w AS prev_year_snaps
  FROM j
  WINDOW w AS (PARTITION BY Name ORDER BY Year, source_file, source_row)
)
SELECT Name,
       Year,
       PPRPG,
       Age,
       prev_year_PPRPG,
       prev_year_rank,
       CAST(prev_year_rank - PosRank AS INTEGER) AS prev_year_rankdiff,
       prev_year_G,
       prev_year_GS,
       prev_year_Rushingatt,
       prev_year_RushingTD,
       prev_year_PassingCmp,
       prev_year_PassingAtt,
       prev_year_PassingYds,
       prev_year_PassingTD,
       prev_year_averageEpa,
       prev_year_totalEpa,
       prev_year_averageWpa,
       prev_year_totalWpa,
       prev_year_snaps
FROM l
WHERE prev_year_averageWpa IS NOT NULL
