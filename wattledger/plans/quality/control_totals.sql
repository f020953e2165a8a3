SELECT source_id, arg_max(price, row_no) FILTER (is_total) AS printed_total,
       coalesce(sum(amount) FILTER (NOT is_footer), 0) AS billed_total,
       billed_total - printed_total AS difference,
       coalesce(-sum(likely_price) FILTER (NOT is_total AND price IS NULL), 0) AS unreadable_prices,
       coalesce(-sum(price) FILTER (NOT is_total AND is_footer), 0) AS cut_as_footer,
       coalesce(sum(price) FILTER (is_total AND NOT is_footer), 0) AS billed_total_rows,
       difference - (unreadable_prices + cut_as_footer + billed_total_rows) AS unexplained
FROM (SELECT *, client ILIKE 'total' AS is_total FROM filled_rows)
GROUP BY source_id
