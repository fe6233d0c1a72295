-- The run folders, with their numbers.
SELECT output_dir, created_at, try_cast(split_part(run_name, '_', 2) AS BIGINT) AS run
FROM run_folders
WHERE is_dir AND starts_with(run_name, 'run_')
  AND regexp_full_match(split_part(run_name, '_', 2), '[0-9]{1,9}')
