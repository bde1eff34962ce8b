SELECT profile_key, import_id,
    nullif(COLUMNS('full_name|job_title|company_name|tags'), ''),
    CASE WHEN isfinite(score) THEN score END AS score,
    count(*) OVER (PARTITION BY profile_key) - 1 AS dropped_repeats
FROM contact_imports
WHERE profile_key <> ''
QUALIFY import_id = min(import_id) OVER (PARTITION BY profile_key)
