-- Each time text of the raw tables and of the staged national ones that names a real minute, with that minute.
SELECT DISTINCT text, try_strptime(text, '%Y-%m-%dT%H:%MZ') AS period
FROM (
    SELECT unnest([from_date, to_date]) AS text FROM raw_national_intensity
    UNION SELECT unnest([from_date, to_date]) FROM raw_generation
    UNION SELECT unnest([from_date, to_date]) FROM raw_regional
    UNION SELECT from_text FROM staged_intensity
    UNION SELECT from_text FROM staged_generation
)
WHERE strftime(period, '%Y-%m-%dT%H:%MZ') = text
