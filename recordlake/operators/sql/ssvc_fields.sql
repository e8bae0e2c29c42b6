-- uses: published_files
SELECT file_path, cve_id, ssvc_exploitation, ssvc_automatable, ssvc_technical_impact
FROM published_files
