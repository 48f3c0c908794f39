-- The record schemas: each declared path below the record, what it must hold, and the reason if it does not.
WITH intensity(path, kind) AS (
    VALUES ('.intensity', 'object'), ('.intensity.forecast', 'integer'),
           ('.intensity.actual', 'optional integer'), ('.intensity.index', 'label')
),
mix(path, kind) AS (
    VALUES ('.generationmix', 'array'), ('.generationmix[]', 'object'),
           ('.generationmix[].fuel', 'string'), ('.generationmix[].perc', 'percentage')
),
region(path, kind) AS (
    VALUES ('', 'array'), ('[]', 'object'), ('[].regionid', 'integer'),
           ('[].dnoregion', 'string'), ('[].shortname', 'string')
),
paths(dataset, path, kind, reason) AS (
    SELECT unnest(['national_intensity', 'national_generation_mix', 'regional_intensity_generation_mix']),
           path, 'string', 'bad_period' FROM (VALUES ('$.from'), ('$.to')) AS period(path)
    UNION ALL SELECT 'national_intensity', '$' || path, kind, 'bad_intensity' FROM intensity
    UNION ALL SELECT 'national_generation_mix', '$' || path, kind, 'bad_mix' FROM mix
    UNION ALL SELECT 'regional_intensity_generation_mix', '$.regions' || path, kind, 'bad_region' FROM region
    UNION ALL SELECT 'regional_intensity_generation_mix', '$.regions[]' || path, kind, 'bad_intensity' FROM intensity
    UNION ALL SELECT 'regional_intensity_generation_mix', '$.regions[]' || path, kind, 'bad_mix' FROM mix
)
SELECT *, regexp_replace(path, '(\[\]|\.\w+)$', '') AS parent_path FROM paths
