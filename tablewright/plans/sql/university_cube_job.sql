-- Attending students of the loaded universities in all eight cuboids.
SELECT grouping(u.province, u.school_type, u.founder)::INTEGER AS cuboid,
    if(grouping(u.province) = 1, '총계', u.province) AS province,
    if(grouping(u.school_type) = 1, '총계', u.school_type) AS school_type,
    if(grouping(u.founder) = 1, '총계', u.founder) AS founder,
    sum(nullif(attending, -1))::BIGINT AS attending
FROM universities AS u
WHERE coalesce(length(school_type), 0) <= 40 AND coalesce(length(school_name), 0) <= 100
    AND coalesce(length(province), 0) <= 10 AND coalesce(length(founder), 0) <= 20
    AND coalesce(greatest(abs(enrolled), abs(attending), abs(on_leave), abs(faculty)), 0) <= 99999999
GROUP BY CUBE (u.province, u.school_type, u.founder)
HAVING count(*) > 0
