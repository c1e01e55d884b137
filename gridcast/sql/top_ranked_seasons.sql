-- Modelled positions' season rows ranked 75 or better.
SELECT regexp_replace(Name, '^\s+|\s+$', '', 'g') AS Name, Year, FantPos, PosRank, PPRPG,
       source_file, source_row
FROM season_totals
WHERE FantPos IN ('RB', 'WR', 'QB') AND PosRank IS NOT NULL AND PosRank <= 75
