-- uses: landed_records, landed_objects
SELECT region.file_id, region.record_pos, entry.positions[2] AS region_pos, entry.positions[3] AS fuel_pos,
       grid_id, file_date, from_text, to_text, region.regionid, region.dnoregion, region.shortname,
       region.forecast AS intensity_forecast, region.intensity_index, entry.fuel, entry.perc AS percentage
FROM landed_records
JOIN landed_objects AS region USING (file_id, record_pos)
JOIN landed_objects AS entry ON entry.file_id = region.file_id AND entry.positions[:2] = region.positions
WHERE is_valid AND len(entry.positions) = 3
