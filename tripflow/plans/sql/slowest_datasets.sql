SELECT dataset_name, ROUND_MEAN(execution_time_seconds) AS avg_execution_time_seconds
FROM run_log WHERE status = 'success' GROUP BY 1 ORDER BY 2 DESC, 1
