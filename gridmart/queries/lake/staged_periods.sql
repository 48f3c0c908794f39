-- The staged national rows with their period, which is null if the time cannot be read.
-- uses: readable_times
SELECT staged_intensity.*, period AS period_from
FROM staged_intensity LEFT JOIN readable_times ON text = from_text
