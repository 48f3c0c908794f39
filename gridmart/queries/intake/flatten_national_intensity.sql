-- uses: landed_records, landed_objects
SELECT file_id, record_pos, grid_id, file_date, from_text, to_text,
       forecast AS intensity_forecast, actual AS intensity_actual, intensity_index, is_stray
FROM landed_records JOIN landed_objects USING (file_id, record_pos)
WHERE is_valid AND dataset = 'national_intensity'
