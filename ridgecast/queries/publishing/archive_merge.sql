-- uses: archive_rows, legacy_upgrade
SELECT *, 'current' AS origin FROM archive_rows
UNION ALL
SELECT *, 'legacy' FROM legacy_upgrade ANTI JOIN archive_rows USING (model, run_date, run_hour, h3_res)
