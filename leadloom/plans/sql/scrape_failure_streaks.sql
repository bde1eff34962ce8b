-- uses: run_result_links
SELECT agent_id,
    first(run_id ORDER BY launched_at, run_id) AS first_run_id,
    last(run_id ORDER BY launched_at, run_id) AS last_run_id,
    count(*) AS failed_runs,
    min(launched_at) AS started_at,
    last(next_launch ORDER BY launched_at, run_id) AS recovered_at
FROM (
    SELECT *, count(result_url) OVER agent AS successes, lead(launched_at) OVER agent AS next_launch
    FROM scrape_runs JOIN run_result_links USING (run_id)
    WINDOW agent AS (PARTITION BY agent_id ORDER BY launched_at, run_id)
)
WHERE result_url IS NULL
GROUP BY agent_id, successes
