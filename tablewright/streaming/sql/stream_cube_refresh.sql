-- Schools and attending students in all eight cuboids.
SELECT grouping(u.province, u.school_type, u.founder)::INTEGER AS cuboid,
    if(grouping(u.province) = 1, '총계', u.province) AS province,
    if(grouping(u.school_type) = 1, '총계', u.school_type) AS school_type,
    if(grouping(u.founder) = 1, '총계', u.founder) AS founder,
    count(*) AS n_schools,
    sum(nullif(attending, -1))::BIGINT AS attending
FROM universities AS u
GROUP BY CUBE (u.province, u.school_type, u.founder)
HAVING count(*) > 0
