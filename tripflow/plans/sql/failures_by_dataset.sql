SELECT dataset_name, sum(validation_failures) AS total_validation_failures FROM run_log GROUP BY 1 ORDER BY 2 DESC, 1
