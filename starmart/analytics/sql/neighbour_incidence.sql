SELECT own.district_id, own.month, own.cases,
       own.cases::DOUBLE * 100000 / own.population AS per_100k,
       count(neighbour_id) AS neighbours,
       coalesce(sum(near.cases), 0)::DOUBLE * 100000 / sum(districts.population)
           AS neighbour_per_100k
FROM district_months AS own
LEFT JOIN neighbours ON neighbours.district_id = own.district_id
LEFT JOIN districts ON districts.district_id = neighbour_id
LEFT JOIN district_months AS near ON near.district_id = neighbour_id AND near.month = own.month
GROUP BY own.district_id, own.month, own.cases, own.population
