-- uses: dated_copies
SELECT
    copy_id,
    ctr,
    (rank() OVER (ORDER BY ctr) + count(*) OVER (ORDER BY ctr)) / 2 / count(*) OVER () AS ctr_label,
    roas,
    (rank() OVER (ORDER BY roas) + count(*) OVER (ORDER BY roas)) / 2 / count(*) OVER () AS roas_label
FROM dated_copies
WHERE split = 'train'
