SELECT cve_id,
    CASE [ssvc_exploitation, ssvc_automatable, ssvc_technical_impact]
        WHEN ['active', 'yes', 'total'] THEN 'act_now' WHEN ['', '', ''] THEN 'untriaged'
        ELSE 'triaged' END AS triage,
    triage = 'act_now' OR cisa_kev = '1' AS patch_first,
    (cisa_kev = '1' AND ssvc_exploitation IN ('none', 'poc'))
        OR (cisa_kev <> '1' AND ssvc_exploitation = 'active') AS signals_conflict
FROM shard_rows
