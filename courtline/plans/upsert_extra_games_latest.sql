-- Current version per feed game id: the greatest updated_at wins.
SELECT DISTINCT ON (id) * FROM extra_games WHERE id IS NOT NULL ORDER BY id, updated_at DESC NULLS LAST
