SELECT * FROM ${convert_logs}
