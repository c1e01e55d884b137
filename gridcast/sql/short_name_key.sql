-- Every season row with its play-log style short name.
WITH t AS (
  SELECT *, regexp_replace(Name, '^\s+|\s+$', '', 'g') AS tname FROM season_totals
)
SELECT tname AS Name, Year, FantPos, source_file, source_row,
       replace(substr(tname, 1, 1) || ' '
               || coalesce(nullif(regexp_extract(tname, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'),
               '  ', '.') AS joinname
FROM t
