-- volume_by_country: reference query over the views of ticket_warehouse.sql.
SELECT country_name, count(*) AS tickets FROM named  GROUP BY country_name ORDER BY tickets DESC, country_name
