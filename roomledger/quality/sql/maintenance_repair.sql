WITH tasks AS (SELECT unnest([d.maintenance FOR d IN damages], max_depth := 2) FROM inspections),
labelled AS (
    SELECT *,
           CASE WHEN category IN ('Seafood', 'Beverages', 'Dairy', 'Shell fish', 'Produce', 'Meat', 'Cereals',
                                  'Confections') THEN 'Repairing'
                WHEN category IN ('Grain', 'Snails', 'Poultry', 'Building') THEN 'Replacing Parts'
           END AS meant
    FROM tasks
    WHERE maintenance_number IS NOT NULL
)
SELECT maintenance_number, list_min(employee_nums) AS requestor_num,
       coalesce(len(employee_nums), 0) = 0 AS lacks_requestor,
       coalesce(meant, category) AS category, meant IS NOT NULL AS relabelled
FROM labelled
