-- uses: stored_facts
SELECT *,
    sum(record_count) OVER (months RANGE INTERVAL 11 MONTHS PRECEDING)::BIGINT AS trailing_12,
    sum(record_count) OVER months::BIGINT AS running_total
FROM (
    SELECT assigner_short_name, date_trunc('month', published_on)::DATE AS month_start,
        count(*) AS record_count
    FROM stored_facts WHERE published_on IS NOT NULL GROUP BY ALL
)
WINDOW months AS (PARTITION BY assigner_short_name ORDER BY month_start)
