SELECT part_number, count(DISTINCT visitor) AS cnt
FROM log_rows WHERE category = 'Microcontrollers and Processors' GROUP BY part_number
