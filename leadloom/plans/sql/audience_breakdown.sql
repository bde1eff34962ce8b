-- uses: engagement_rollup, route_by_disposition, keyed_records
SELECT audience, degree, route, count(*) AS people,
    sum(likes_company + likes_personal)::BIGINT AS likes,
    sum(comments_company + comments_personal)::BIGINT AS comments
FROM (SELECT * REPLACE (coalesce(nullif(degree, ''), 'unknown') AS degree) FROM engagement_rollup)
JOIN route_by_disposition USING (profile_key)
JOIN (
    SELECT profile_key, if(count(DISTINCT source) > 1, 'both', min(source)) AS audience
    FROM keyed_records GROUP BY ALL
) USING (profile_key)
GROUP BY CUBE (audience, degree, route)
HAVING count(*) > 0
