-- uses: claim_verdicts
SELECT doc_id, claim_no, token, expected, verdict FROM claim_verdicts
