-- The landed files that replace their day: those with a valid record of that day.
-- uses: landed_file_counts
SELECT CASE dataset WHEN 'national_intensity' THEN 'raw_national_intensity'
                    WHEN 'national_generation_mix' THEN 'raw_generation' ELSE 'raw_regional' END AS raw_table,
       grid_id, file_date, file_date::VARCHAR AS day_text
FROM landed_file_counts
WHERE loadable > 0
