WITH files AS (
    SELECT grid_id, file_date FROM staged_regional
    GROUP BY ALL
    HAVING NOT bool_or(starts_with(from_text, file_date::VARCHAR) AND try_cast(intensity_forecast AS INT) IS NULL)
)
SELECT * EXCLUDE (id, loaded_at), false AS is_new
FROM raw_regional ANTI JOIN files ON files.grid_id = raw_regional.grid_id AND file_date::VARCHAR = left(from_date, 10)
UNION ALL
SELECT grid_id, from_text, to_text, regionid, dnoregion, shortname, try_cast(intensity_forecast AS INT),
       intensity_index, fuel, percentage::FLOAT, true
FROM staged_regional SEMI JOIN files USING (grid_id, file_date)
WHERE starts_with(from_text, file_date::VARCHAR)
