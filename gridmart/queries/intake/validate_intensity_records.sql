-- uses: landed_records, flatten_national_intensity
SELECT file_id, record_pos, is_valid, flat.from_text, flat.to_text,
       intensity_forecast AS forecast, intensity_actual AS actual, intensity_index
FROM landed_records LEFT JOIN flatten_national_intensity AS flat USING (file_id, record_pos)
WHERE dataset = 'national_intensity'
