-- The batches of the change log that have a valid time, with that instant.
SELECT *, try_cast(regexp_replace(fetch_time, '(Z|\+00:00)$', '') AS TIMESTAMP) AS logged_at
FROM delta_log
WHERE fetch_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|\+00:00)'
    AND fetch_time > '0001' AND logged_at IS NOT NULL
