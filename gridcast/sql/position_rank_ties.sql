-- Position ranks held by several rows of one season.
SELECT FantPos, Year, PosRank, count(*) AS rows,
       count(DISTINCT regexp_replace(Name, '^\s+|\s+$', '', 'g')) AS names
FROM season_totals
WHERE PosRank IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2
