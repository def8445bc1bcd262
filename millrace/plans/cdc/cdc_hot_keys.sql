-- uses: changes
SELECT log_partition, row_key, count(*) AS estimated_changes,
       (sum(count(*)) OVER (PARTITION BY log_partition))::BIGINT AS partition_changes
FROM changes
GROUP BY log_partition, row_key
QUALIFY estimated_changes * 100 >= partition_changes
