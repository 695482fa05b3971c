SELECT table_name, column_name,
       (row_number() OVER (checked ORDER BY id_number, id_text, bad_value))::INT AS sample_no,
       coalesce(id_text, id_number::VARCHAR) AS record_id, bad_value,
       count(*) OVER checked AS violations
FROM $negative_values
WINDOW checked AS (PARTITION BY table_name, column_name)
QUALIFY sample_no <= 5
