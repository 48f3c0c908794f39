-- uses: landed_records, landed_objects
SELECT file_id, record_pos, is_valid,
       if(is_valid, max(from_text), NULL) AS from_text,
       if(is_valid, count(regionid), NULL)::INT AS region_count,
       if(is_valid, count(perc), NULL)::INT AS entry_count,
       if(is_valid, coalesce(sum(forecast), 0), NULL)::BIGINT AS forecast_sum
FROM landed_records LEFT JOIN landed_objects USING (file_id, record_pos)
WHERE dataset = 'regional_intensity_generation_mix'
GROUP BY file_id, record_pos, is_valid
