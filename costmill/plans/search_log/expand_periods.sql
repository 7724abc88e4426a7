-- uses: checked_conditions
SELECT log_id, NOT bad_period AS valid, canonical, start_month, end_month, provisional
FROM checked_conditions WHERE c IS NOT NULL AND type IS DISTINCT FROM 'unsupported'
