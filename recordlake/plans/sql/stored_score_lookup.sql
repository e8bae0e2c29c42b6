-- uses: score_provenance
SELECT * FROM score_provenance
