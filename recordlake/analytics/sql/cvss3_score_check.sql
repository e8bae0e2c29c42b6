-- uses: stored_facts
WITH letters AS (
    SELECT cve_id, score, regexp_extract(cvss_vector,
        '^CVSS:3\.1/AV:([NALP])/AC:([LH])/PR:([NLH])/UI:([NR])'
            || '/S:([UC])/C:([HLN])/I:([HLN])/A:([HLN])',
        ['av', 'ac', 'pr', 'ui', 's', 'c', 'i', 'a']) AS v
    FROM stored_facts
), parts AS (
    SELECT *,
        1 - list_product([1 - (MAP {'H': 0.56, 'L': 0.22, 'N': 0})[letter]::DOUBLE
            FOR letter IN [v.c, v.i, v.a]]) AS x,
        if(v.s = 'U', 6.42 * x, 7.52 * (x - 0.029) - 3.25 * pow(x - 0.02, 15)) AS impact,
        8.22::DOUBLE * (MAP {'N': 0.85, 'A': 0.62, 'L': 0.55, 'P': 0.2})[v.av]
            * if(v.ac = 'L', 0.77, 0.44) * if(v.ui = 'N', 0.85, 0.62)
            * (MAP {'NU': 0.85, 'LU': 0.62, 'HU': 0.27, 'NC': 0.85, 'LC': 0.68,
                'HC': 0.5})[v.pr || v.s]
            AS ease
    FROM letters WHERE v.av <> ''
)
SELECT cve_id, score AS stated_score,
    if(impact > 0, ceil(least((impact + ease) * if(v.s = 'C', 1.08, 1), 10)::DECIMAL(9,
        5) * 10) / 10, 0)
        AS computed_score,
    stated_score IS NOT DISTINCT FROM computed_score AS agrees
FROM parts
