WITH pieces AS (
    SELECT cve_id, [
        [piece[len(name) + 2:] FOR piece IN string_split(cvss_vector, '/')
            IF starts_with(piece, name || ':')][-1]
        FOR name IN ['AV', 'AC', 'PR', 'UI', 'C', 'I', 'A', 'VC', 'VI', 'VA']] AS metric
    FROM shard_rows WHERE cvss_vector <> ''
)
SELECT cve_id, metric[1] AS attack_vector, metric[2] AS attack_complexity,
    metric[3] AS privileges_required, metric[4] AS user_interaction,
    coalesce(metric[5], metric[8]) AS confidentiality, coalesce(metric[6], metric[9]) AS integrity,
    coalesce(metric[7], metric[10]) AS availability,
    metric[:4] IS NOT DISTINCT FROM ['N', 'L', 'N', 'N'] AS remote_easy,
    remote_easy AND [confidentiality, integrity, availability] IS NOT DISTINCT FROM ['H', 'H', 'H']
        AS total_compromise
FROM pieces
