-- uses: stg_changes
-- Each deal's last change, which may be its deletion.
SELECT * FROM stg_changes QUALIFY change_no = max(change_no) OVER (PARTITION BY opportunity_id)
