-- Team dimensions against the franchise list: missing, unknown or repeated teams.
WITH lk AS (SELECT lower(alias) AS k, min(canonical) AS canonical FROM team_aliases GROUP BY 1),
keys AS (
    SELECT 'team_stats' AS dimension, team AS raw FROM team_stats
    UNION ALL SELECT 'rest_stats', team_name FROM rest_stats
    UNION ALL SELECT 'schedule_rest', teams FROM schedule_rest
),
canon AS (
    SELECT dimension, coalesce(lk.canonical, regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS canonical
    FROM keys LEFT JOIN lk ON lk.k = lower(regexp_replace(raw, '^\s+|\s+$', '', 'g'))
),
dims AS (SELECT DISTINCT dimension FROM keys),
names AS (
    SELECT dimension, canonical FROM canon
    UNION SELECT d.dimension, f.full_name FROM dims d CROSS JOIN franchises f
)
SELECT n.dimension, n.canonical,
       CAST((SELECT count(*) FROM canon c WHERE c.dimension = n.dimension AND c.canonical = n.canonical) AS BIGINT) AS n_rows,
       n.canonical IN (SELECT full_name FROM franchises) AS known
FROM names n
WHERE (SELECT count(*) FROM canon c WHERE c.dimension = n.dimension AND c.canonical = n.canonical) <> 1
   OR n.canonical NOT IN (SELECT full_name FROM franchises)
