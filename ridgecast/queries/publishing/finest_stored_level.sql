-- uses: every_stored_level
-- Each published run's rows at its greatest resolution.
SELECT * FROM every_stored_level QUALIFY h3_res = max(h3_res) OVER (PARTITION BY model, run_date, run_hour)
