-- Games rolled up from box-score rows: first-row fields, side codes, summed points.
WITH b AS (
    SELECT *,
           CASE source_file
               WHEN 'regular_season_box_scores_2010_2024_part_1.csv' THEN 1
               WHEN 'regular_season_box_scores_2010_2024_part_2.csv' THEN 2
               WHEN 'regular_season_box_scores_2010_2024_part_3.csv' THEN 3
               WHEN 'play_off_box_scores_2010_2024.csv' THEN 4
           END AS frank
    FROM box_scores
    WHERE gameId IS NOT NULL
      AND source_file IN ('regular_season_box_scores_2010_2024_part_1.csv',
                          'regular_season_box_scores_2010_2024_part_2.csv',
                          'regular_season_box_scores_2010_2024_part_3.csv',
                          'play_off_box_scores_2010_2024.csv')
),
firsts AS (
    SELECT gameId,
           first(game_date ORDER BY frank, source_line) AS game_date,
           first(season_year ORDER BY frank, source_line) AS season_year,
           first(regexp_replace(matchup, '^\s+|\s+$', '', 'g') ORDER BY frank, source_line) AS matchup,
           first(CASE WHEN frank = 4 THEN 'playoff' ELSE 'regular' END ORDER BY frank, source_line) AS season_type
    FROM b GROUP BY gameId
),
codes AS (
    SELECT gameId, teamTricode AS code, min(frank * 10000000000 + source_line) AS ord,
           sum(points) AS pts,
           sum(2 * coalesce(fieldGoalsMade, 0) + coalesce(threePointersMade, 0) + coalesce(freeThrowsMade, 0)) AS rebuilt
    FROM b GROUP BY gameId, teamTricode
),
two AS (
    SELECT gameId, count(*) AS n, arg_min(code, ord) AS c1, arg_max(code, ord) AS c2
    FROM codes WHERE code IS NOT NULL GROUP BY gameId
),
sides AS (
    SELECT f.*,
           CASE WHEN contains(f.matchup, '@')
                THEN regexp_replace(split_part(f.matchup, '@', 2), '^\s+|\s+$', '', 'g')
                WHEN contains(f.matchup, 'vs') AND len(string_split(replace(f.matchup, 'vs.', 'vs'), 'vs')) = 2
                THEN regexp_replace(string_split(replace(f.matchup, 'vs.', 'vs'), 'vs')[1], '^\s+|\s+$', '', 'g')
                WHEN t.n = 2 THEN t.c1 END AS home_code,
           CASE WHEN contains(f.matchup, '@')
                THEN regexp_replace(split_part(f.matchup, '@', 1), '^\s+|\s+$', '', 'g')
                WHEN contains(f.matchup, 'vs') AND len(string_split(replace(f.matchup, 'vs.', 'vs'), 'vs')) = 2
                THEN regexp_replace(string_split(replace(f.matchup, 'vs.', 'vs'), 'vs')[2], '^\s+|\s+$', '', 'g')
                WHEN t.n = 2 THEN t.c2 END AS away_code
    FROM firsts f LEFT JOIN two t USING (gameId)
),
scored AS (
    SELECT s.*,
           CAST(coalesce((SELECT sum(pts) FROM codes c WHERE c.gameId = s.gameId AND c.code = s.home_code), 0) AS BIGINT) AS hp,
           CAST(coalesce((SELECT sum(pts) FROM codes c WHERE c.gameId = s.gameId AND c.code = s.away_code), 0) AS BIGINT) AS ap,
           CAST(coalesce((SELECT sum(rebuilt) FROM codes c WHERE c.gameId = s.gameId AND c.code = s.home_code), 0) AS BIGINT) AS hr,
           CAST(coalesce((SELECT sum(rebuilt) FROM codes c WHERE c.gameId = s.gameId AND c.code = s.away_code), 0) AS BIGINT) AS ar
    FROM sides s
    WHERE s.home_code IS NOT NULL AND s.away_code IS NOT NULL
),
lk AS (SELECT alias, min(canonical) AS canonical FROM team_aliases GROUP BY alias)
SELECT s.gameId, s.game_date, s.season_year,
       coalesce(h.canonical, s.home_code) AS home_team,
       coalesce(a.canonical, s.away_code) AS away_team,
       s.home_code AS home_team_code, s.away_code AS away_team_code,
       CASE WHEN s.hp = 0 AND s.ap = 0 THEN s.hr ELSE s.hp END AS home_score,
       CASE WHEN s.hp = 0 AND s.ap = 0 THEN s.ar ELSE s.ap END AS away_score,
       s.season_type, s.matchup
FROM scored s
LEFT JOIN lk h ON h.alias = s.home_code
LEFT JOIN lk a ON a.alias = s.away_code
