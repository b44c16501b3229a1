-- Cleaned games with rest_stats figures attached to both sides (canonical team name join).
WITH cg AS (
WITH games AS (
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
           first(CASE WHEN frank = 4 THEN 'playoff' ELSE 'regular' END ORDER BY frank, source_line) AS season_type,
           min(frank * 10000000000 + source_line) AS ord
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
       s.season_type, s.matchup, s.ord
FROM scored s
LEFT JOIN lk h ON h.alias = s.home_code
LEFT JOIN lk a ON a.alias = s.away_code
),
cleaned_text AS (
    SELECT *, CASE WHEN regexp_replace(game_date, '^[\s"]+|[\s"]+$', '', 'g') IN ('nan', 'None', 'NaT', '') THEN NULL
                   ELSE regexp_replace(game_date, '^[\s"]+|[\s"]+$', '', 'g') END AS t
    FROM games
),
ci AS (SELECT lower(alias) AS k, min(canonical) AS canonical FROM team_aliases GROUP BY 1),
prepared AS (
    SELECT c.gameId,
        coalesce(
            CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(t, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(t, '%m/%d/%Y') END,
            CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(t, '%d/%m/%Y') END,
            CASE WHEN regexp_full_match(t, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(t, '%Y/%m/%d') END,
            CASE WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(t, '%m-%d-%Y') END,
            CASE WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(t, '%d-%m-%Y') END,
            CASE WHEN regexp_full_match(t, '\d{4}\.\d{1,2}\.\d{1,2}') THEN try_strptime(t, '%Y.%m.%d') END,
            CASE WHEN regexp_full_match(t, '\d{1,2}\.\d{1,2}\.\d{4}') THEN try_strptime(t, '%m.%d.%Y') END,
            CASE WHEN regexp_full_match(t, '\d{1,2}\.\d{1,2}\.\d{4}') THEN try_strptime(t, '%d.%m.%Y') END,
            CASE WHEN regexp_full_match(t, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(t, '%b %d, %Y') END,
            CASE WHEN regexp_full_match(t, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(t, '%B %d, %Y') END,
            CASE WHEN regexp_full_match(t, '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(t, '%d %b %Y') END,
            CASE WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d') END,
            CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
                 THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d') END
        )::DATE AS game_date,
        c.season_year,
        coalesce(h.canonical, regexp_replace(c.home_team, '^\s+|\s+$', '', 'g')) AS home_team,
        coalesce(a.canonical, regexp_replace(c.away_team, '^\s+|\s+$', '', 'g')) AS away_team,
        c.home_team_code, c.away_team_code, c.home_score, c.away_score, c.season_type, c.matchup, c.ord
    FROM cleaned_text c
    LEFT JOIN ci h ON h.k = lower(regexp_replace(c.home_team, '^\s+|\s+$', '', 'g'))
    LEFT JOIN ci a ON a.k = lower(regexp_replace(c.away_team, '^\s+|\s+$', '', 'g'))
),
valid AS (
    SELECT * FROM prepared
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND game_date IS NOT NULL
      AND home_score BETWEEN 0 AND 200 AND away_score BETWEEN 0 AND 200
      AND NOT (home_score = 0 AND away_score = 0)
)
SELECT gameId, game_date, season_year, home_team, away_team, home_team_code, away_team_code,
       home_score, away_score, season_type, matchup
FROM (SELECT *, row_number() OVER (PARTITION BY game_date, home_team, away_team ORDER BY ord) AS rn FROM valid)
WHERE rn = 1
),
lk AS (SELECT lower(alias) AS k, min(canonical) AS canonical FROM team_aliases GROUP BY 1),
dim AS (
    SELECT coalesce(lk.canonical, regexp_replace(d.team_name, '^\s+|\s+$', '', 'g')) AS _team, d.*
    FROM rest_stats d LEFT JOIN lk ON lk.k = lower(regexp_replace(d.team_name, '^\s+|\s+$', '', 'g'))
)
SELECT cg.*, h.four_in_five_b2b_gp AS home_rest_four_in_five_b2b_gp, h.four_in_five_b2b_win_pct AS home_rest_four_in_five_b2b_win_pct, h.four_in_five_b2b_aed AS home_rest_four_in_five_b2b_aed, h.three_in_four_b2b_gp AS home_rest_three_in_four_b2b_gp, h.three_in_four_b2b_win_pct AS home_rest_three_in_four_b2b_win_pct, h.three_in_four_b2b_aed AS home_rest_three_in_four_b2b_aed, h.b2b_gp AS home_rest_b2b_gp, h.b2b_win_pct AS home_rest_b2b_win_pct, h.b2b_aed AS home_rest_b2b_aed, h.three_in_four_gp AS home_rest_three_in_four_gp, h.three_in_four_win_pct AS home_rest_three_in_four_win_pct, h.three_in_four_aed AS home_rest_three_in_four_aed, h.one_day_gp AS home_rest_one_day_gp, h.one_day_win_pct AS home_rest_one_day_win_pct, h.one_day_aed AS home_rest_one_day_aed, h.two_days_gp AS home_rest_two_days_gp, h.two_days_win_pct AS home_rest_two_days_win_pct, h.two_days_aed AS home_rest_two_days_aed, h.three_plus_days_gp AS home_rest_three_plus_days_gp, h.three_plus_days_win_pct AS home_rest_three_plus_days_win_pct, h.three_plus_days_aed AS home_rest_three_plus_days_aed, a.four_in_five_b2b_gp AS away_rest_four_in_five_b2b_gp, a.four_in_five_b2b_win_pct AS away_rest_four_in_five_b2b_win_pct, a.four_in_five_b2b_aed AS away_rest_four_in_five_b2b_aed, a.three_in_four_b2b_gp AS away_rest_three_in_four_b2b_gp, a.three_in_four_b2b_win_pct AS away_rest_three_in_four_b2b_win_pct, a.three_in_four_b2b_aed AS away_rest_three_in_four_b2b_aed, a.b2b_gp AS away_rest_b2b_gp, a.b2b_win_pct AS away_rest_b2b_win_pct, a.b2b_aed AS away_rest_b2b_aed, a.three_in_four_gp AS away_rest_three_in_four_gp, a.three_in_four_win_pct AS away_rest_three_in_four_win_pct, a.three_in_four_aed AS away_rest_three_in_four_aed, a.one_day_gp AS away_rest_one_day_gp, a.one_day_win_pct AS away_rest_one_day_win_pct, a.one_day_aed AS away_rest_one_day_aed, a.two_days_gp AS away_rest_two_days_gp, a.two_days_win_pct AS away_rest_two_days_win_pct, a.two_days_aed AS away_rest_two_days_aed, a.three_plus_days_gp AS away_rest_three_plus_days_gp, a.three_plus_days_win_pct AS away_rest_three_plus_days_win_pct, a.three_plus_days_aed AS away_rest_three_plus_days_aed
FROM cg
LEFT JOIN dim h ON h._team = cg.home_team
LEFT JOIN dim a ON a._team = cg.away_team
