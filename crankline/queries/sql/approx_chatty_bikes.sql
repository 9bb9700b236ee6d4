SELECT bike_id, count(*) AS estimated_deliveries, (SELECT count(*) FROM bike_messages) AS total_deliveries
FROM bike_messages
GROUP BY bike_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM bike_messages)
