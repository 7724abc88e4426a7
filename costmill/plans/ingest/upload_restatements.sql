-- uses: newest_uploads
WITH uploaded AS (
    SELECT month, factory_code, cost_item, lot_id, amount FROM newest_uploads WHERE feed = 'cost'
), ledger AS (
    SELECT posting_month AS month, factory_code, cost_item, lot_id, amount FROM cost_postings
), fates AS (
    SELECT *, 'kept' AS fate FROM (FROM uploaded INTERSECT ALL FROM ledger)
    UNION ALL SELECT *, 'added' FROM (FROM uploaded EXCEPT ALL FROM ledger)
    UNION ALL SELECT *, 'removed' FROM (FROM ledger EXCEPT ALL FROM uploaded)
)
SELECT month, factory_code, file_id, count(*) FILTER (fate = 'kept') AS rows_kept,
       count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate = 'removed') AS rows_removed,
       coalesce(sum(amount) FILTER (fate != 'added'), 0)::DECIMAL(28, 2) AS old_amount,
       coalesce(sum(amount) FILTER (fate != 'removed'), 0)::DECIMAL(28, 2) AS new_amount
FROM fates JOIN (SELECT DISTINCT month, factory_code, file_id FROM newest_uploads WHERE feed = 'cost') USING (month, factory_code)
GROUP BY ALL
