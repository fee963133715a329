SELECT id, area_id AS district_id, case_id, period AS month, total
FROM facts WHERE table_name = 'fact_district_monthly'
