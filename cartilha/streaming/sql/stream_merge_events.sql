-- uses: silver_merge_events
SELECT * FROM silver_merge_events
