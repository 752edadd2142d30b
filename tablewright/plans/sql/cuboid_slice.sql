-- Attending students by province and founder.
SELECT province, founder, sum(nullif(attending, -1))::BIGINT AS attending
FROM universities
GROUP BY province, founder
