SELECT * FROM ${logs_to_statistics}
