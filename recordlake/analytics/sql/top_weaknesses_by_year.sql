-- uses: stored_facts
SELECT published_year,
    row_number() OVER (PARTITION BY published_year ORDER BY count(*) DESC, weakness_id)::INT
        AS place,
    weakness_id, count(*) AS record_count, count(*) / year_total AS share
FROM (
    SELECT year(published_on)::INT AS published_year, weakness_list,
        count(*) OVER (PARTITION BY published_year) AS year_total
    FROM stored_facts WHERE published_on IS NOT NULL
), unnest(weakness_list) AS _(weakness_id)
GROUP BY published_year, year_total, weakness_id
QUALIFY place <= 10
