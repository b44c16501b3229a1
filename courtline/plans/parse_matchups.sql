-- Every distinct matchup with its home and away codes.
WITH raw AS (
    SELECT DISTINCT raw FROM (
        SELECT matchup AS raw FROM box_scores UNION ALL SELECT MATCHUP FROM player_gamelogs
    ) WHERE raw IS NOT NULL
), m AS (
    SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS t FROM raw
)
SELECT raw,
       CASE WHEN contains(t, '@') THEN regexp_replace(split_part(t, '@', 2), '^\s+|\s+$', '', 'g')
            WHEN contains(t, 'vs') AND len(string_split(replace(t, 'vs.', 'vs'), 'vs')) = 2
            THEN regexp_replace(string_split(replace(t, 'vs.', 'vs'), 'vs')[1], '^\s+|\s+$', '', 'g') END AS home_code,
       CASE WHEN contains(t, '@') THEN regexp_replace(split_part(t, '@', 1), '^\s+|\s+$', '', 'g')
            WHEN contains(t, 'vs') AND len(string_split(replace(t, 'vs.', 'vs'), 'vs')) = 2
            THEN regexp_replace(string_split(replace(t, 'vs.', 'vs'), 'vs')[2], '^\s+|\s+$', '', 'g') END AS away_code,
       contains(t, '@') OR (contains(t, 'vs') AND len(string_split(replace(t, 'vs.', 'vs'), 'vs')) = 2) AS parsed
FROM m
