SELECT status, raw_count AS total FROM counts
