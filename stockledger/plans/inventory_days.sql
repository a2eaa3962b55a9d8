-- Day rows of the ledger for branch {branch}, {start} to {end}, labelled with
-- their day class.  {b_costs} and {d_costs} are the revisions classes B and D
-- take on the latest earlier date: pc (all of them) or lcr (the latest).  Written in the relational form of the four class
-- definitions (latest date by max and join back), independent of the
-- single-pass plan, so the two can check each other.
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)
), elig AS (
  SELECT item_id, barcode FROM item_master WHERE linked_flag = '0'
), mv AS (
  SELECT item_id, movement_date,
         quantity * TRY_CAST(regexp_extract(trim(multiplier), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS sq
  FROM stock_movements
  WHERE branch = '{branch}' AND movement_date BETWEEN DATE '{start}' AND DATE '{end}'
), mwb AS (
  SELECT m.item_id, m.movement_date, m.sq, e.barcode FROM mv m JOIN elig e ON m.item_id = e.item_id
), net AS (
  SELECT item_id, barcode, movement_date, CAST(SUM(sq) AS DECIMAL(18,3)) AS net_movement
  FROM mwb GROUP BY item_id, barcode, movement_date
), pc AS (
  SELECT cost_id, effective_date, barcode, cost, wholesale_price, retail_price,
         COALESCE(LAG(cost) OVER (PARTITION BY barcode ORDER BY effective_date, cost_id), cost) AS prev_cost
  FROM cost_revisions
), lcr AS (
  SELECT * FROM pc
  QUALIFY ROW_NUMBER() OVER (PARTITION BY barcode, effective_date ORDER BY cost_id DESC) = 1
), sc AS (
  SELECT item_id, stock_date, on_hand FROM stock_counts WHERE branch = '{branch}'
), class_a AS (
  SELECT DISTINCT n.item_id, n.barcode, n.movement_date AS stock_date, n.net_movement,
         s.on_hand AS units, l.cost AS unit_cost, l.prev_cost, l.wholesale_price, l.retail_price
  FROM net n
  JOIN lcr l ON l.barcode = n.barcode AND l.effective_date = n.movement_date
  JOIN sc s ON s.item_id = n.item_id AND s.stock_date = n.movement_date
), b_days AS (
  SELECT n.*, (SELECT MAX(c.effective_date) FROM cost_revisions c
               WHERE c.barcode = n.barcode AND c.effective_date < n.movement_date) AS p
  FROM net n
  WHERE NOT EXISTS (SELECT 1 FROM cost_revisions c
                    WHERE c.barcode = n.barcode AND c.effective_date = n.movement_date)
), class_b AS (
  SELECT DISTINCT b.item_id, b.barcode, b.movement_date AS stock_date, b.net_movement,
         s.on_hand AS units, r.cost AS unit_cost, r.prev_cost, r.wholesale_price, r.retail_price
  FROM b_days b
  JOIN {b_costs} r ON r.barcode = b.barcode AND r.effective_date = b.p
  JOIN sc s ON s.item_id = b.item_id AND s.stock_date = b.movement_date
), c_days AS (
  SELECT e.item_id, e.barcode, d.day,
         (SELECT MAX(s.stock_date) FROM sc s WHERE s.item_id = e.item_id AND s.stock_date < d.day) AS q
  FROM elig e CROSS JOIN days d
  WHERE EXISTS (SELECT 1 FROM cost_revisions c WHERE c.barcode = e.barcode AND c.effective_date = d.day)
    AND NOT EXISTS (SELECT 1 FROM mwb m WHERE m.barcode = e.barcode AND m.movement_date = d.day)
), class_c AS (
  SELECT DISTINCT c.item_id, c.barcode, c.day AS stock_date, CAST(0 AS DECIMAL(18,3)) AS net_movement,
         s.on_hand AS units, l.cost AS unit_cost, l.prev_cost, l.wholesale_price, l.retail_price
  FROM c_days c
  JOIN lcr l ON l.barcode = c.barcode AND l.effective_date = c.day
  JOIN sc s ON s.item_id = c.item_id AND s.stock_date = c.q
), d_days AS (
  SELECT e.item_id, e.barcode, d.day,
         (SELECT MAX(c.effective_date) FROM cost_revisions c
          WHERE c.barcode = e.barcode AND c.effective_date < d.day) AS p,
         (SELECT MAX(s.stock_date) FROM sc s WHERE s.item_id = e.item_id AND s.stock_date < d.day) AS q
  FROM elig e CROSS JOIN days d
  WHERE NOT EXISTS (SELECT 1 FROM mv m WHERE m.item_id = e.item_id AND m.movement_date = d.day)
    AND NOT EXISTS (SELECT 1 FROM cost_revisions c WHERE c.barcode = e.barcode AND c.effective_date = d.day)
), class_d AS (
  SELECT x.item_id, x.barcode, x.day AS stock_date, CAST(0 AS DECIMAL(18,3)) AS net_movement,
         s.on_hand AS units, r.cost AS unit_cost, r.prev_cost, r.wholesale_price, r.retail_price
  FROM d_days x
  JOIN {d_costs} r ON r.barcode = x.barcode AND r.effective_date = x.p
  JOIN sc s ON s.item_id = x.item_id AND s.stock_date = x.q
)
SELECT 'A' AS day_class, * FROM class_a
UNION ALL SELECT 'B', * FROM class_b
UNION ALL SELECT 'C', * FROM class_c
UNION ALL SELECT 'D', * FROM class_d
