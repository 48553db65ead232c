-- uses: silver_latest_events
SELECT * FROM silver_latest_events
