WITH urgent AS (
    SELECT o_custkey AS merge_key, 'urgent' AS source, o_orderstatus AS label
    FROM orders WHERE o_orderpriority = '1-URGENT'
), others AS (
    SELECT o_custkey AS merge_key, 'high', o_orderstatus FROM orders WHERE o_orderpriority = '2-HIGH'
    UNION ALL
    SELECT c_custkey, 'customer', c_mktsegment FROM customer
)
SELECT * FROM urgent
UNION
SELECT * FROM others ANTI JOIN urgent USING (merge_key) WHERE merge_key IS NOT NULL
