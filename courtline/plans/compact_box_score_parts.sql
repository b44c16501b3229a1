-- The three regular-season box-score files, untagged.
SELECT * FROM box_scores
WHERE source_file IN ('regular_season_box_scores_2010_2024_part_1.csv',
                      'regular_season_box_scores_2010_2024_part_2.csv',
                      'regular_season_box_scores_2010_2024_part_3.csv')
