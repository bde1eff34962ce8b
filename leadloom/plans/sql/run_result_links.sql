SELECT run_id, source,
    regexp_extract_all(log_text, 'https://files\.example/[^\t-\r\x{85}\p{Z}]+?/result\.json')[1]
        AS result_url
FROM scrape_runs
