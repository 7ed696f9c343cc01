SELECT ingestion_timestamp, dataset_name, error_message FROM run_log WHERE status = 'failed' ORDER BY ingestion_timestamp
