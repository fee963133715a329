WITH declared AS (
    SELECT 'fact_' || level || '_' || grain AS table_name,
           ['id', level || '_id', 'case_id', period, 'total'] AS names,
           ['bigint', 'string', 'int', 'string', 'bigint'] AS types,
           (SELECT count(*) FROM facts
            WHERE facts.table_name = 'fact_' || level || '_' || grain) AS row_count
    FROM (
        SELECT level, unnest(['daily', 'monthly', 'yearly']) AS grain,
               unnest(['date', 'month', 'year']) AS period
        FROM unnest(['province', 'district']) AS levels(level)
    )
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
       unnest(types) AS data_type, row_count
FROM declared
