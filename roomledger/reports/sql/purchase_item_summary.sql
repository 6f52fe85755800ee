WITH lines AS (
    SELECT transaction_number, unnest(purchase_lines, max_depth := 2)
    FROM money_transactions
    WHERE kind = 'purchase' AND year(transaction_time) BETWEEN 2017 AND 2019
),
items AS (
    SELECT supply_number, entry_name AS supply_name, count(DISTINCT transaction_number) AS purchase_count,
           sum(quantity)::BIGINT AS total_quantity,
           sum(quantity) / count(DISTINCT transaction_number) AS avg_quantity,
           sum(quantity::BIGINT * unit_price)::BIGINT AS spend
    FROM lines JOIN catalog_entries ON catalog_number = supply_number AND kind = 'supply'
    WHERE quantity IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT coalesce(sum(spend), 0)::BIGINT FROM items) AS period_spend FROM items
