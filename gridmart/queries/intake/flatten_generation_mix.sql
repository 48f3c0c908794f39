-- uses: landed_records, landed_objects
SELECT file_id, record_pos, positions[2] AS fuel_pos, grid_id, file_date, from_text, to_text, fuel, perc
FROM landed_records JOIN landed_objects USING (file_id, record_pos)
WHERE is_valid AND dataset = 'national_generation_mix' AND len(positions) = 2
