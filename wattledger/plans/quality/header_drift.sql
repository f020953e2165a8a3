SELECT header, field,
       (SELECT first(known.field ORDER BY levenshtein(known.header_key, seen.header_key), known.field)
        FROM known_headers AS known
        WHERE seen.field IS NULL AND levenshtein(known.header_key, seen.header_key) <= 1) AS resembles,
       export_count, first_column, last_column
FROM (SELECT header, header_key, field, count(DISTINCT source_id) AS export_count,
             min(column_no) AS first_column, max(column_no) AS last_column
      FROM header_cells GROUP BY ALL) AS seen
