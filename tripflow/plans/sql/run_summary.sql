SELECT ingestion_timestamp, dataset_name, schema_version, processed_records, inserted_records, duplicate_records,
       rejected_records, validation_failures, round(execution_time_seconds, 2) AS execution_time_seconds, status
FROM run_log ORDER BY ingestion_timestamp
