-- uses: post_links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY post_urn) AS people FROM post_links)
SELECT a.post_urn AS post_a, b.post_urn AS post_b, a.people AS people_a, b.people AS people_b,
    count(*) AS shared_people, count(*) / (a.people + b.people - count(*)) AS similarity
FROM sized a JOIN sized b ON a.profile_key = b.profile_key AND a.post_urn < b.post_urn
GROUP BY a.post_urn, b.post_urn, a.people, b.people
HAVING shared_people >= 5 AND similarity >= 0.2
