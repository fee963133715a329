SELECT case_id AS id, status_name, status_detail, status FROM cases
