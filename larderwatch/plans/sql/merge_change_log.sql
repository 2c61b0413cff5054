-- uses: winning_versions
WITH old_cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM notifications)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (reference))))
), new_cells AS (
    SELECT * FROM (SELECT stage_id, CAST(COLUMNS(* EXCLUDE (stage_id)) AS VARCHAR) FROM winning_versions)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (reference, stage_id))))
)
SELECT reference, column_name, old_value, new_value, stage_id
FROM old_cells JOIN new_cells USING (reference, column_name)
WHERE old_value IS DISTINCT FROM new_value
