-- The first line of each creative in the log.
SELECT * EXCLUDE (seq) FROM creatives QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
