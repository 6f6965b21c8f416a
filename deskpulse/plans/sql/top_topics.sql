-- top_topics: reference query over the views of ticket_warehouse.sql.
SELECT topic_name, count(*) AS tickets FROM named  GROUP BY topic_name ORDER BY tickets DESC, topic_name LIMIT 10
