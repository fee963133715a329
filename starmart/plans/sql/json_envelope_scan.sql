SELECT file_id, verdict, record_no, field_name, value
FROM verdicts LEFT JOIN fields USING (file_id)
WHERE field_name IS NOT NULL OR verdict IN ('malformed', 'no_content')
