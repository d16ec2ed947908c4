-- The stream ends with the tables of one batch ingest.
${ingest_run}
