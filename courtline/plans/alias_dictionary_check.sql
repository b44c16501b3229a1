-- Problems of the alias dictionary: conflicts, canonicals that are not their own alias, repeats.
SELECT 'conflict' AS problem, lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS value, CAST(count(*) AS BIGINT) AS n
FROM team_aliases GROUP BY 2 HAVING count(DISTINCT canonical) > 1
UNION ALL
SELECT 'not_self', canonical, CAST(count(*) AS BIGINT)
FROM team_aliases a
WHERE NOT EXISTS (SELECT 1 FROM team_aliases b WHERE b.alias = a.canonical AND b.canonical = a.canonical)
GROUP BY canonical
UNION ALL
SELECT 'repeat', alias, CAST(count(*) AS BIGINT) FROM team_aliases GROUP BY alias, canonical HAVING count(*) > 1
