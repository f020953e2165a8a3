WITH
deals AS (
    SELECT customer, start_date, end_date, amount * 365 / (end_date - start_date + 1) AS rate
    FROM deal_contracts WHERE customer IS NOT NULL AND amount > 0 AND end_date >= start_date
    QUALIFY row_number() OVER (PARTITION BY meter, start_date ORDER BY source_id DESC, row_no DESC) = 1),
books AS (
    SELECT customer, month, sum(rate) AS book, month = min(month) OVER (PARTITION BY customer) AS is_first
    FROM (SELECT *, unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)) AS month
          FROM deals)
    WHERE last_day(month) <= end_date
    GROUP BY customer, month),
changes AS (
    SELECT * FROM books
    FULL JOIN (SELECT customer, month + INTERVAL 1 MONTH AS month, book AS earlier FROM books) USING (customer, month))
SELECT strftime(month, '%Y-%m') AS book_month, count(book) AS customer_count,
       coalesce(sum(earlier), 0) AS opening,
       coalesce(sum(book) FILTER (is_first), 0) AS won,
       coalesce(sum(book) FILTER (NOT is_first AND earlier IS NULL), 0) AS won_back,
       coalesce(sum(book - earlier) FILTER (book > earlier), 0) AS grown,
       coalesce(sum(earlier - book) FILTER (book < earlier), 0) AS shrunk,
       coalesce(sum(earlier) FILTER (book IS NULL), 0) AS lost,
       coalesce(sum(book), 0) AS closing
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM changes)
LEFT JOIN changes USING (month)
GROUP BY month
