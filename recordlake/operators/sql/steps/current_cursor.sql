-- One row with the cursor of the state that was saved last.
-- uses: load_run_state
SELECT last(saved_cursor ORDER BY state_no) AS saved_cursor FROM load_run_state
