-- Null keys, repeated keys and unknown parents.
SELECT dimension,
       if(member_id IS NULL, 'null_key', 'duplicate_key') AS violation,
       member_id AS key_value,
       count(*) AS row_count
FROM load_dimensions
GROUP BY dimension, member_id
HAVING member_id IS NULL OR count(*) > 1
UNION ALL
SELECT dimension, 'orphan', parent_id, count(*)
FROM load_dimensions AS child
WHERE parent_id IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM load_dimensions AS parent
    WHERE parent.member_id = child.parent_id
      AND parent.dimension = CASE child.dimension WHEN 'dim_facility' THEN 'dim_datacenter'
                                                  WHEN 'dim_rack' THEN 'dim_facility'
                                                  ELSE 'dim_rack' END
)
GROUP BY dimension, parent_id
