WITH numbered AS (
    SELECT row_number() OVER (ORDER BY rec_pos) - 1 AS row_no, rec_pos, rec_json FROM infoboxes
)
SELECT 'head' AS slice_name, * FROM numbered WHERE row_no < 5
UNION ALL
SELECT 'middle', * FROM numbered WHERE row_no BETWEEN 3600 AND 3604
UNION ALL
SELECT 'tail', * FROM numbered WHERE row_no >= (SELECT count(*) FROM infoboxes) - 5
