-- The batches of the change log that lie after the cursor.
-- uses: current_cursor
SELECT * FROM delta_log
WHERE coalesce(fetch_time > (SELECT saved_cursor FROM current_cursor), true)
