-- Rows of the four delivered box-score files, tagged by file.
SELECT *, CASE WHEN source_file = 'play_off_box_scores_2010_2024.csv' THEN 'playoff' ELSE 'regular' END AS season_type
FROM box_scores
WHERE source_file IN ('regular_season_box_scores_2010_2024_part_1.csv',
                      'regular_season_box_scores_2010_2024_part_2.csv',
                      'regular_season_box_scores_2010_2024_part_3.csv',
                      'play_off_box_scores_2010_2024.csv')
