WITH dated AS (
    SELECT source_id, row_no, start_date, end_date, to_months(try_cast(months AS INTEGER)) AS length,
           try_cast(strftime(start_date, '%Y-%d-%m') AS DATE) AS swapped_start,
           try_cast(strftime(end_date, '%Y-%d-%m') AS DATE) AS swapped_end
    FROM contracts
    WHERE months BETWEEN 1 AND 1200 AND months = floor(months)),
readings AS (
    SELECT *, unnest([0, 1, 2, 3]) AS turn,
           unnest([start_date, swapped_start, start_date, swapped_start]) AS likely_start,
           unnest([end_date, end_date, swapped_end, swapped_end]) AS likely_end
    FROM dated)
SELECT source_id, row_no, start_date, end_date, likely_start, likely_end
FROM readings
WHERE likely_end - (likely_start + length)::DATE BETWEEN -2 AND 0
QUALIFY turn = min(turn) OVER (PARTITION BY source_id, row_no) AND turn > 0
