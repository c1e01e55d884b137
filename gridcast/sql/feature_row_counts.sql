-- Feature, training, holdout, year-gap and incomplete-training rows per position.
WITH f AS (
  SELECT 'RB' AS FantPos, * FROM (
WITH s AS (
  SELECT * REPLACE (regexp_replace(Name, '^\s+|\s+$', '', 'g') AS Name) FROM season_totals
  WHERE FantPos = 'RB' AND PosRank IS NOT NULL AND PosRank <= 75
), k AS (
  SELECT *, replace(substr(Name, 1, 1) || ' ' || coalesce(nullif(regexp_extract(Name, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'), '  ', '.') AS joinname FROM s
), m AS (
  SELECT rusher_player_name AS player, CAST(year(game_date) AS INTEGER) AS yr,
         avg(epa) AS averageEpa, sum(epa) AS totalEpa, avg(wpa) AS averageWpa,
         sum(wpa) AS totalWpa, count(*) AS snaps
  FROM plays
  WHERE play_type = 'run' AND qb_scramble = 0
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
         lag(RushingY_A) OVER w AS prev_year_RushingY_A,
         lag(RushingAtt) OVER w AS prev_year_Rushingatt,
         lag(RushingTD) OVER w AS prev_year_RushingTD,
         lag(ReceivingTgt) OVER w AS prev_year_ReceivingTgt,
         lag(ReceivingY_R) OVER w AS prev_year_ReceivingY_R,
         lag(ReceivingTD) OVER w AS prev_year_ReceivingTD,
         lag(averageEpa) OVER w AS prev_year_averageEpa,
         lag(totalEpa) OVER w AS prev_year_totalEpa,
         lag(averageWpa) OVER w AS prev_year_averageWpa,
         lag(totalWpa) OVER w AS prev_year_totalWpa,
         lag(snaps) OVER w AS prev_year_snaps
         , lag(Year) OVER w AS _prev_Year, lag(source_file) OVER w AS _prev_file,
         lag(source_row) OVER w AS _prev_row
  FROM j
  WINDOW w AS (PARTITION BY Name ORDER BY Year, source_file, source_row)
)
SELECT source_file, source_row, _prev_Year,
       coalesce(_prev_Year = Year AND _prev_file = source_file AND _prev_row = source_row, false) AS _repeat,
       Name,
       Year,
       PPRPG,
       Age,
       prev_year_PPRPG,
       prev_year_rank,
       CAST(prev_year_rank - PosRank AS INTEGER) AS prev_year_rankdiff,
       prev_year_G,
       prev_year_GS,
       prev_year_RushingY_A,
       prev_year_Rushingatt,
       prev_year_RushingTD,
       prev_year_ReceivingTgt,
       prev_year_ReceivingY_R,
       prev_year_ReceivingTD,
       prev_year_averageEpa,
       prev_year_totalEpa,
       prev_year_averageWpa,
       prev_year_totalWpa,
       prev_year_snaps
FROM l
WHERE prev_year_averageWpa IS NOT NULL
  )
  UNION ALL BY NAME
  SELECT 'WR' AS FantPos, * FROM (
WITH s AS (
  SELECT * REPLACE (regexp_replace(Name, '^\s+|\s+$', '', 'g') AS Name) FROM season_totals
  WHERE FantPos = 'WR' AND PosRank IS NOT NULL AND PosRank <= 75
), k AS (
  SELECT *, replace(substr(Name, 1, 1) || ' ' || coalesce(nullif(regexp_extract(Name, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'), '  ', '.') AS joinname FROM s
), m AS (
  SELECT receiver_player_name AS player, CAST(year(game_date) AS INTEGER) AS yr,
         avg(epa) AS averageEpa, sum(epa) AS totalEpa, avg(wpa) AS averageWpa,
         sum(wpa) AS totalWpa, count(*) AS snaps
  FROM plays
  WHERE play_type = 'pass' AND qb_scramble = 0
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
         lag(ReceivingTgt) OVER w AS prev_year_ReceivingTgt,
         lag(ReceivingY_R) OVER w AS prev_year_ReceivingY_R,
         lag(ReceivingTD) OVER w AS prev_year_ReceivingTD,
         lag(averageEpa) OVER w AS prev_year_averageEpa,
         lag(totalEpa) OVER w AS prev_year_totalEpa,
         lag(averageWpa) OVER w AS prev_year_averageWpa,
         lag(totalWpa) OVER w AS prev_year_totalWpa,
         lag(snaps) OVER w AS prev_year_snaps
         , lag(Year) OVER w AS _prev_Year, lag(source_file) OVER w AS _prev_file,
         lag(source_row) OVER w AS _prev_row
  FROM j
  WINDOW w AS (PARTITION BY Name ORDER BY Year, source_file, source_row)
)
SELECT source_file, source_row, _prev_Year,
       coalesce(_prev_Year = Year AND _prev_file = source_file AND _prev_row = source_row, false) AS _repeat,
       Name,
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
       prev_year_ReceivingTgt,
       prev_year_ReceivingY_R,
       prev_year_ReceivingTD,
       prev_year_averageEpa,
       prev_year_totalEpa,
       prev_year_averageWpa,
       prev_year_totalWpa,
       prev_year_snaps
FROM l
WHERE prev_year_averageWpa IS NOT NULL
  )
  UNION ALL BY NAME
  SELECT 'QB' AS FantPos, * FROM (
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
         , lag(Year) OVER w AS _prev_Year, lag(source_file) OVER w AS _prev_file,
         lag(source_row) OVER w AS _prev_row
  FROM j
  WINDOW w AS (PARTITION BY Name ORDER BY Year, source_file, source_row)
)
SELECT source_file, source_row, _prev_Year,
       coalesce(_prev_Year = Year AND _prev_file = source_file AND _prev_row = source_row, false) AS _repeat,
       Name,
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
  )
), o AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY FantPos
           ORDER BY md5('999|' || Name || '|' || CAST(Year AS VARCHAR)), Name, Year,
                    source_file, source_row, _repeat) AS _rn,
         count(*) OVER (PARTITION BY FantPos) AS _n
  FROM f
), sp AS (
  SELECT *, _rn <= floor(0.75 * _n) AS is_train FROM o
), flagged AS (
  SELECT *, CASE FantPos
    WHEN 'RB' THEN (PPRPG IS NULL OR isnan(CAST(PPRPG AS DOUBLE))) OR (prev_year_PPRPG IS NULL OR isnan(CAST(prev_year_PPRPG AS DOUBLE))) OR (prev_year_rank IS NULL OR isnan(CAST(prev_year_rank AS DOUBLE))) OR (Age IS NULL OR isnan(CAST(Age AS DOUBLE))) OR (prev_year_G IS NULL OR isnan(CAST(prev_year_G AS DOUBLE))) OR (prev_year_GS IS NULL OR isnan(CAST(prev_year_GS AS DOUBLE))) OR (prev_year_RushingY_A IS NULL OR isnan(CAST(prev_year_RushingY_A AS DOUBLE))) OR (prev_year_Rushingatt IS NULL OR isnan(CAST(prev_year_Rushingatt AS DOUBLE))) OR (prev_year_averageEpa IS NULL OR isnan(CAST(prev_year_averageEpa AS DOUBLE))) OR (prev_year_totalEpa IS NULL OR isnan(CAST(prev_year_totalEpa AS DOUBLE))) OR (prev_year_averageWpa IS NULL OR isnan(CAST(prev_year_averageWpa AS DOUBLE))) OR (prev_year_totalWpa IS NULL OR isnan(CAST(prev_year_totalWpa AS DOUBLE))) OR (prev_year_RushingTD IS NULL OR isnan(CAST(prev_year_RushingTD AS DOUBLE))) OR (prev_year_ReceivingTgt IS NULL OR isnan(CAST(prev_year_ReceivingTgt AS DOUBLE))) OR (prev_year_ReceivingY_R IS NULL OR isnan(CAST(prev_year_ReceivingY_R AS DOUBLE))) OR (prev_year_ReceivingTD IS NULL OR isnan(CAST(prev_year_ReceivingTD AS DOUBLE))) OR (prev_year_snaps IS NULL OR isnan(CAST(prev_year_snaps AS DOUBLE)))
    WHEN 'WR' THEN (PPRPG IS NULL OR isnan(CAST(PPRPG AS DOUBLE))) OR (prev_year_PPRPG IS NULL OR isnan(CAST(prev_year_PPRPG AS DOUBLE))) OR (prev_year_rank IS NULL OR isnan(CAST(prev_year_rank AS DOUBLE))) OR (Age IS NULL OR isnan(CAST(Age AS DOUBLE))) OR (prev_year_G IS NULL OR isnan(CAST(prev_year_G AS DOUBLE))) OR (prev_year_GS IS NULL OR isnan(CAST(prev_year_GS AS DOUBLE))) OR (prev_year_Rushingatt IS NULL OR isnan(CAST(prev_year_Rushingatt AS DOUBLE))) OR (prev_year_RushingTD IS NULL OR isnan(CAST(prev_year_RushingTD AS DOUBLE))) OR (prev_year_averageEpa IS NULL OR isnan(CAST(prev_year_averageEpa AS DOUBLE))) OR (prev_year_totalEpa IS NULL OR isnan(CAST(prev_year_totalEpa AS DOUBLE))) OR (prev_year_averageWpa IS NULL OR isnan(CAST(prev_year_averageWpa AS DOUBLE))) OR (prev_year_totalWpa IS NULL OR isnan(CAST(prev_year_totalWpa AS DOUBLE))) OR (prev_year_ReceivingTgt IS NULL OR isnan(CAST(prev_year_ReceivingTgt AS DOUBLE))) OR (prev_year_ReceivingY_R IS NULL OR isnan(CAST(prev_year_ReceivingY_R AS DOUBLE))) OR (prev_year_ReceivingTD IS NULL OR isnan(CAST(prev_year_ReceivingTD AS DOUBLE))) OR (prev_year_snaps IS NULL OR isnan(CAST(prev_year_snaps AS DOUBLE)))
    WHEN 'QB' THEN (PPRPG IS NULL OR isnan(CAST(PPRPG AS DOUBLE))) OR (prev_year_PPRPG IS NULL OR isnan(CAST(prev_year_PPRPG AS DOUBLE))) OR (prev_year_rank IS NULL OR isnan(CAST(prev_year_rank AS DOUBLE))) OR (Age IS NULL OR isnan(CAST(Age AS DOUBLE))) OR (prev_year_G IS NULL OR isnan(CAST(prev_year_G AS DOUBLE))) OR (prev_year_GS IS NULL OR isnan(CAST(prev_year_GS AS DOUBLE))) OR (prev_year_Rushingatt IS NULL OR isnan(CAST(prev_year_Rushingatt AS DOUBLE))) OR (prev_year_RushingTD IS NULL OR isnan(CAST(prev_year_RushingTD AS DOUBLE))) OR (prev_year_averageEpa IS NULL OR isnan(CAST(prev_year_averageEpa AS DOUBLE))) OR (prev_year_totalEpa IS NULL OR isnan(CAST(prev_year_totalEpa AS DOUBLE))) OR (prev_year_averageWpa IS NULL OR isnan(CAST(prev_year_averageWpa AS DOUBLE))) OR (prev_year_totalWpa IS NULL OR isnan(CAST(prev_year_totalWpa AS DOUBLE))) OR (prev_year_PassingCmp IS NULL OR isnan(CAST(prev_year_PassingCmp AS DOUBLE))) OR (prev_year_PassingAtt IS NULL OR isnan(CAST(prev_year_PassingAtt AS DOUBLE))) OR (prev_year_PassingYds IS NULL OR isnan(CAST(prev_year_PassingYds AS DOUBLE))) OR (prev_year_PassingTD IS NULL OR isnan(CAST(prev_year_PassingTD AS DOUBLE))) OR (prev_year_snaps IS NULL OR isnan(CAST(prev_year_snaps AS DOUBLE)))
  END AS _incomplete FROM sp
)
SELECT FantPos,
       count(*) AS feature_rows,
       count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS test_rows,
       count(*) FILTER (WHERE _prev_Year IS DISTINCT FROM Year - 1) AS gap_rows,
       count(*) FILTER (WHERE is_train AND _incomplete) AS incomplete_train_rows
FROM flagged
GROUP BY FantPos
