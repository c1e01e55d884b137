-- Season rows the projection drops or may misjoin, with the first rule they break.
WITH d AS (
  SELECT *, count(*) AS n FROM season_totals GROUP BY ALL
), tagged AS (
  SELECT source_file, source_row, Name, Year, n,
    CASE
      WHEN PosRank IS NULL THEN 'no_rank'
      WHEN PPRPG IS NULL OR isnan(PPRPG) THEN 'no_label'
      WHEN Age IS NULL THEN 'no_age'
      WHEN regexp_matches(Name, '^\s|\s$') THEN 'padded_name'
      WHEN regexp_matches(Name, '[*+]') THEN 'marked_name'
    END AS rule
  FROM d
), expanded AS (
  SELECT source_file, source_row, Name, Year, coalesce(rule, 'repeated_row') AS reason,
         unnest(range(CASE WHEN rule IS NULL THEN n - 1 ELSE n END)) AS copy_no
  FROM tagged
)
SELECT source_file, source_row, Name, Year, reason FROM expanded
