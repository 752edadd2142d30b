-- Every breach of a declared key, length or number of digits.
SELECT 'port_traffic' AS table_name, row_id, 'port' AS column_name, 'null_key' AS violation
FROM port_traffic WHERE port IS NULL
UNION ALL
SELECT 'port_traffic', row_id, 'port', 'duplicate_key'
FROM port_traffic WHERE port IS NOT NULL QUALIFY count(*) OVER (PARTITION BY port) > 1
UNION ALL
SELECT 'port_traffic', row_id, 'port', 'too_long' FROM port_traffic WHERE length(port) > 20
UNION ALL
SELECT 'port_traffic', row_id, name, 'too_many_digits'
FROM port_traffic UNPIVOT (x FOR name IN (in_ships, in_tons, out_ships, out_tons))
WHERE length(ltrim(x::VARCHAR, '-')) > if(name LIKE '%ships', 5, 10)
UNION ALL
SELECT 'universities', row_id, name, 'too_long'
FROM universities UNPIVOT (x FOR name IN (school_type, school_name, province, founder))
WHERE length(x) > CASE name WHEN 'school_type' THEN 40 WHEN 'school_name' THEN 100 WHEN 'province' THEN 10 ELSE 20 END
UNION ALL
SELECT 'universities', row_id, name, 'too_many_digits'
FROM universities UNPIVOT (x FOR name IN (enrolled, attending, on_leave, faculty))
WHERE length(ltrim(x::VARCHAR, '-')) > 8
