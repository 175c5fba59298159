"""Reference SQL for the queries, written for DuckDB over the source tables registered as views.

Each constant states, in plain SQL, what the query of the same name returns, so
a test can run it on a single machine and compare. Output columns are cast to
the types the Spark queries return. Exact ratios use integer division, as the
Spark side does, because DuckDB would divide decimals in floating point.
"""

from __future__ import annotations


def _ratio(num: str, den: str, digits: int) -> str:
    """Exact ``num / den`` rounded half away from zero to ``digits`` decimals."""
    n = f"(CAST(ROUND(CAST(({num}) AS DECIMAL(38,6)) * 1000000) AS HUGEINT) * {10 ** digits})"
    d = f"CAST(ROUND(CAST(({den}) AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    shifted = f"CAST({signed} AS DECIMAL(38,0)) * CAST(0.{'0' * (digits - 1)}1 AS DECIMAL(38,{digits}))" if digits else f"CAST({signed} AS DECIMAL(38,0))"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE CAST({shifted} AS DECIMAL(38,{digits})) END)"


R = _ratio

# Current versions: the highest revision per order, the latest modification per line and per account.
ORDERS = "(SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)"
LINES = "(SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date DESC) = 1)"
ACCOUNTS = "(SELECT * FROM customer_accounts QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC) = 1)"
CATEGORIZED = (
    f"(SELECT l.*, c.product_category_id, c.name AS category_name FROM {LINES} l "
    "JOIN products p ON p.product_id = l.product_id "
    "JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id "
    "JOIN categories c ON c.product_category_id = s.product_category_id)"
)
FULL_NAME = (
    "concat_ws(' ', nullif(trim({p}.first_name, ' '), ''), nullif(trim({p}.middle_name, ' '), ''), "
    "nullif(trim({p}.last_name, ' '), ''))"
)
STATUS_NAME = (
    "CASE {s} WHEN 1 THEN 'in process' WHEN 2 THEN 'approved' WHEN 3 THEN 'backordered' WHEN 4 THEN 'rejected' "
    "WHEN 5 THEN 'shipped' WHEN 6 THEN 'cancelled' ELSE 'unknown' END"
)
FACT = (
    f"(SELECT l.*, o.order_date, o.customer_id, o.territory_id, o.sales_person_id, o.online_order_flag, o.status, "
    f"o.sales_order_number FROM {LINES} l JOIN {ORDERS} o ON o.sales_order_id = l.sales_order_id)"
)

KPI_SUMMARY = f"""
SELECT CAST(count(*) AS BIGINT) AS order_count,
       CAST(ROUND(sum(total_due), 2) AS DECIMAL(38,2)) AS revenue,
       {R('sum(total_due)', '1000000', 2)} AS revenue_millions,
       {R('sum(total_due)', 'count(*)', 2)} AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM {ORDERS}
"""

REVENUE_TREND = f"""
SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS period_start,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(ROUND(sum(total_due), 2) AS DECIMAL(38,2)) AS revenue
FROM {ORDERS} GROUP BY 1
"""

GROWTH_YOY = f"""
WITH y AS (SELECT CAST(year(order_date) AS INTEGER) AS yr, sum(total_due) AS rev FROM {ORDERS} GROUP BY 1),
p AS (SELECT yr, rev, lag(rev) OVER (ORDER BY yr) AS prev FROM y)
SELECT yr AS year, CAST(ROUND(rev, 2) AS DECIMAL(38,2)) AS revenue, {R('100 * (rev - prev)', 'prev', 1)} AS yoy_pct FROM p
"""

GROWTH_MOM = f"""
WITH m AS (SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month_start, sum(total_due) AS revenue
           FROM {ORDERS} GROUP BY 1),
p AS (SELECT month_start, revenue, lag(revenue) OVER (ORDER BY month_start) AS prev_revenue FROM m)
SELECT month_start, CAST(revenue AS DECIMAL(29,4)) AS revenue, CAST(prev_revenue AS DECIMAL(29,4)) AS prev_revenue,
       CAST(revenue - prev_revenue AS DECIMAL(30,4)) AS change,
       {R('100 * (revenue - prev_revenue)', 'prev_revenue', 1)} AS change_pct
FROM p
"""

TERRITORY_RUNNING_TOTAL = f"""
SELECT o.sales_order_id, o.territory_id, t.name AS territory_name, CAST(o.order_date AS DATE) AS order_date, o.total_due,
       CAST(sum(o.total_due) OVER (PARTITION BY o.territory_id ORDER BY CAST(o.order_date AS DATE)
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,4)) AS running_revenue
FROM {ORDERS} o LEFT JOIN territories t ON t.territory_id = o.territory_id
"""

DAILY_MOVING_AVERAGE = f"""
WITH d AS (SELECT CAST(order_date AS DATE) AS order_date, sum(total_due) AS rev FROM {ORDERS} GROUP BY 1)
SELECT order_date, CAST(rev AS DECIMAL(29,4)) AS daily_revenue,
       CAST(avg(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg
FROM d
"""

TOP_PRODUCTS = f"""
WITH p AS (SELECT p.name AS product_name, sum(l.line_total) AS revenue, sum(l.order_qty) AS units
           FROM {LINES} l JOIN products p ON p.product_id = l.product_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank, product_name,
       CAST(revenue AS DECIMAL(38,6)) AS revenue, CAST(units AS BIGINT) AS units
FROM p QUALIFY rank <= 10
"""

CATEGORY_PERFORMANCE = f"""
SELECT product_category_id, category_name, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
       CAST(sum(order_qty) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(38,6)) AS revenue
FROM {CATEGORIZED} GROUP BY 1, 2
"""

CATEGORY_CATALOG_STATS = f"""
SELECT c.product_category_id, c.name AS category_name, CAST(count(*) AS BIGINT) AS product_count,
       {R('sum(p.list_price)', 'count(*)', 2)} AS avg_list_price
FROM products p JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id
JOIN categories c ON c.product_category_id = s.product_category_id GROUP BY 1, 2
"""

CATEGORY_REVENUE_SHARE = f"""
WITH r AS (SELECT product_category_id, category_name, sum(line_total) AS revenue FROM {CATEGORIZED} GROUP BY 1, 2),
t AS (SELECT *, sum(revenue) OVER () AS total FROM r)
SELECT product_category_id, category_name, CAST(revenue AS DECIMAL(38,6)) AS revenue, {R('100 * revenue', 'total', 2)} AS pct_of_total FROM t
"""

SUBCATEGORY_PERFORMANCE = f"""
WITH pp AS (SELECT product_id, sum(order_qty) AS u, sum(line_total) AS r FROM {LINES} GROUP BY 1),
sc AS (SELECT s.product_subcategory_id, s.name AS subcategory_name, count(*) AS product_count,
              coalesce(sum(pp.u), 0) AS units, coalesce(sum(pp.r), 0) AS revenue
       FROM products p JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id
       LEFT JOIN pp ON pp.product_id = p.product_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, subcategory_name, product_subcategory_id) AS INTEGER) AS rank,
       product_subcategory_id, subcategory_name, CAST(product_count AS BIGINT) AS product_count,
       CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(38,6)) AS revenue
FROM sc QUALIFY rank <= 10
"""

CATEGORY_YEAR_PIVOT = f"""
SELECT l.category_name,
       {", ".join(f'CAST(coalesce(sum(l.line_total) FILTER (WHERE year(o.order_date) = {y}), 0) AS DECIMAL(38,6)) AS "{y}"' for y in (2022, 2023, 2024, 2025))}
FROM {CATEGORIZED} l JOIN {ORDERS} o ON o.sales_order_id = l.sales_order_id
WHERE year(o.order_date) IN (2022, 2023, 2024, 2025) GROUP BY 1
"""

CATEGORY_MONTHLY_REVENUE = f"""
SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month_start, l.category_name,
       CAST(sum(l.line_total) AS DECIMAL(38,6)) AS revenue
FROM {CATEGORIZED} l JOIN {ORDERS} o ON o.sales_order_id = l.sales_order_id GROUP BY 1, 2
"""

TERRITORY_REVENUE = f"""
SELECT o.territory_id, t.name AS territory_name, t.group_name AS region_group, CAST(count(*) AS BIGINT) AS order_count,
       CAST(ROUND(sum(o.total_due), 2) AS DECIMAL(38,2)) AS revenue
FROM {ORDERS} o JOIN territories t ON t.territory_id = o.territory_id GROUP BY 1, 2, 3
"""

REGION_YEAR_REVENUE = f"""
SELECT t.group_name AS region_group, CAST(year(o.order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS order_count,
       CAST(ROUND(sum(o.total_due), 2) AS DECIMAL(38,2)) AS revenue
FROM {ORDERS} o JOIN territories t ON t.territory_id = o.territory_id GROUP BY 1, 2
"""

TERRITORY_SCORECARD = f"""
WITH o AS (SELECT * FROM {ORDERS}),
tot AS (SELECT o.territory_id, t.name AS territory_name, count(*) AS n, sum(o.total_due) AS rev
        FROM o JOIN territories t ON t.territory_id = o.territory_id GROUP BY 1, 2),
lc AS (SELECT o.territory_id, l.category_name, sum(l.line_total) AS rev
       FROM {CATEGORIZED} l JOIN o ON o.sales_order_id = l.sales_order_id GROUP BY 1, 2),
best AS (SELECT * FROM lc QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY rev DESC, category_name) = 1)
SELECT tot.territory_id, tot.territory_name, CAST(tot.n AS BIGINT) AS order_count,
       CAST(ROUND(tot.rev, 2) AS DECIMAL(38,2)) AS revenue, {R('tot.rev', 'tot.n', 2)} AS avg_order_value,
       best.category_name AS best_category, CAST(best.rev AS DECIMAL(38,6)) AS best_category_revenue
FROM tot LEFT JOIN best ON best.territory_id = tot.territory_id
"""

SEGMENT_SALES = f"""
WITH j AS (SELECT CASE WHEN a.person_id IS NOT NULL THEN 'individual' WHEN a.store_id IS NOT NULL THEN 'store' ELSE 'unknown' END AS customer_type,
                  a.territory_id, o.sales_order_id, o.total_due
           FROM {ORDERS} o JOIN {ACCOUNTS} a ON a.customer_id = o.customer_id)
SELECT customer_type, territory_id, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
       CAST(ROUND(sum(total_due), 2) AS DECIMAL(38,2)) AS revenue, {R('sum(total_due)', 'count(DISTINCT sales_order_id)', 2)} AS avg_order_value
FROM j GROUP BY 1, 2
"""

CUSTOMER_SPEND = f"""
SELECT a.customer_id, CAST(count(o.sales_order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(o.total_due), 0) AS DECIMAL(29,4)) AS spend, coalesce(sum(o.total_due), 0) > 2000 AS is_high_value
FROM {ACCOUNTS} a LEFT JOIN {ORDERS} o ON o.customer_id = a.customer_id GROUP BY 1
"""

CUSTOMER_TIERS = f"""
WITH s AS (SELECT a.customer_id, coalesce(sum(l.line_total), 0) AS spend
           FROM {ACCOUNTS} a LEFT JOIN {ORDERS} o ON o.customer_id = a.customer_id
           LEFT JOIN {LINES} l ON l.sales_order_id = o.sales_order_id GROUP BY 1)
SELECT customer_id, CAST(spend AS DECIMAL(38,6)) AS spend,
       CASE WHEN spend >= 3000 THEN 'VIP' WHEN spend >= 2000 THEN 'Gold' WHEN spend >= 1000 THEN 'Silver'
            WHEN spend > 0 THEN 'Bronze' ELSE 'Inactive' END AS tier,
       CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank
FROM s
"""

COHORT_RETENTION = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS m FROM {ORDERS}),
c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY 1),
j AS (SELECT c.cm, CAST(12 * (year(a.m) - year(c.cm)) + month(a.m) - month(c.cm) AS INTEGER) AS k, a.customer_id
      FROM a JOIN c ON c.customer_id = a.customer_id)
SELECT cm AS cohort_month, k AS months_since_first, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM j WHERE k BETWEEN 0 AND 12 GROUP BY 1, 2
"""

RFM_SEGMENTATION = f"""
WITH o AS (SELECT * FROM {ORDERS}),
c AS (SELECT customer_id, (SELECT max(CAST(order_date AS DATE)) FROM o) - max(CAST(order_date AS DATE)) AS recency_days,
             count(*) AS frequency, sum(total_due) AS monetary FROM o GROUP BY 1),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r, ntile(5) OVER (ORDER BY frequency, customer_id) AS f,
             ntile(5) OVER (ORDER BY monetary, customer_id) AS m FROM c)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(ROUND(monetary, 2) AS DECIMAL(38,2)) AS monetary, CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score,
       CAST(m AS INTEGER) AS m_score, CAST(r + f + m AS INTEGER) AS rfm_total,
       CASE WHEN r + f + m >= 13 THEN 'Champions' WHEN r + f + m >= 10 THEN 'Loyal' WHEN r + f + m >= 7 THEN 'Potential' ELSE 'At Risk' END AS segment
FROM s
"""

PARETO_SPLIT = f"""
WITH c AS (SELECT customer_id, sum(total_due) AS rev FROM {ORDERS} GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, customer_id) AS rn, count(*) OVER () AS n FROM c),
s AS (SELECT CASE WHEN rn <= floor(0.2 * n) THEN 'Top 20%' ELSE 'Bottom 80%' END AS segment, rev FROM r),
labels AS (SELECT * FROM (VALUES ('Top 20%'), ('Bottom 80%')) v(segment)),
total AS (SELECT sum(rev) AS t FROM c)
SELECT l.segment, CAST(count(s.rev) AS BIGINT) AS customers, CAST(ROUND(sum(s.rev), 2) AS DECIMAL(38,2)) AS revenue,
       {R('100 * sum(s.rev)', 'any_value(total.t)', 1)} AS pct
FROM labels l LEFT JOIN s ON s.segment = l.segment CROSS JOIN total GROUP BY 1
"""

PARETO_CURVE = f"""
WITH c AS (SELECT customer_id, sum(total_due) AS revenue FROM {ORDERS} GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank, sum(revenue) OVER (ORDER BY revenue DESC) AS cumulative,
             count(*) OVER () AS n, sum(revenue) OVER () AS total FROM c)
SELECT CAST(rank AS BIGINT) AS rank, customer_id, CAST(revenue AS DECIMAL(29,4)) AS revenue, CAST(cumulative AS DECIMAL(38,4)) AS cumulative_revenue,
       {R('100 * rank', 'n', 1)} AS customer_pct, {R('100 * cumulative', 'total', 1)} AS revenue_pct
FROM r
"""

ORDER_FREQUENCY = f"""
WITH c AS (SELECT customer_id, count(*) AS n FROM {ORDERS} GROUP BY 1)
SELECT CASE WHEN n = 1 THEN '1 order' WHEN n <= 5 THEN '2-5 orders' WHEN n <= 10 THEN '6-10 orders' ELSE '10+ orders' END AS segment,
       CAST(count(*) AS BIGINT) AS customer_count
FROM c GROUP BY 1
"""

BASKET_STATS = f"""
WITH o AS (SELECT total_due FROM {ORDERS}),
s AS (SELECT total_due, row_number() OVER (ORDER BY total_due) AS rn, count(*) OVER () AS n FROM o),
med AS (SELECT sum(total_due) AS ms, count(*) AS mn FROM s WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1)
SELECT {R('(SELECT sum(total_due) FROM o)', '(SELECT count(*) FROM o)', 2)} AS avg_basket,
       {R('med.ms', 'med.mn', 2)} AS median_basket,
       CAST(ROUND((SELECT min(total_due) FROM o), 2) AS DECIMAL(38,2)) AS min_basket,
       CAST(ROUND((SELECT max(total_due) FROM o), 2) AS DECIMAL(38,2)) AS max_basket
FROM med
"""

PRODUCT_AFFINITY = f"""
WITH x AS (SELECT l.sales_order_id, p.name, count(*) AS n FROM {LINES} l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2),
pr AS (SELECT a.name AS product_1, b.name AS product_2, sum(a.n * b.n) AS bt
       FROM x a JOIN x b ON a.sales_order_id = b.sales_order_id AND a.name < b.name GROUP BY 1, 2 HAVING sum(a.n * b.n) > 50)
SELECT CAST(row_number() OVER (ORDER BY bt DESC, product_1, product_2) AS INTEGER) AS rank, product_1, product_2,
       CAST(bt AS BIGINT) AS bought_together
FROM pr QUALIFY rank <= 15
"""

SEASONALITY_BY_MONTH = f"""
SELECT CAST(month(order_date) AS INTEGER) AS month, {R('sum(total_due)', 'count(*)', 2)} AS avg_revenue,
       CAST(count(*) AS BIGINT) AS order_count
FROM {ORDERS} GROUP BY 1
"""

SEASONALITY_BY_WEEKDAY = f"""
SELECT CAST(dayofweek(order_date) AS INTEGER) AS dow, {R('sum(total_due)', 'count(*)', 2)} AS avg_revenue,
       CAST(count(*) AS BIGINT) AS order_count
FROM {ORDERS} GROUP BY 1
"""

PRICE_SEGMENTS = f"""
SELECT CASE WHEN unit_price < 50 THEN 'Budget' WHEN unit_price < 200 THEN 'Mid-range' WHEN unit_price < 1000 THEN 'Premium' ELSE 'Luxury' END AS price_segment,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(ROUND(sum(line_total), 2) AS DECIMAL(38,2)) AS revenue
FROM {LINES} GROUP BY 1
"""

ORDER_VALUE_HISTOGRAM = f"""
WITH v AS (SELECT CAST(total_due AS DOUBLE) AS v FROM {ORDERS} WHERE total_due < 5000),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v HAVING count(*) > 0),
c AS (SELECT CAST(LEAST(CASE WHEN w = 0 THEN 0 ELSE floor((v - lo) / w) END, 49) AS INTEGER) AS bin, count(*) AS n FROM v, b GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT bins.bin, lo + bins.bin * w AS bin_start, lo + bins.bin * w + w AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS order_count
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""

WEEKDAY_BOX_STATS = f"""
WITH v AS (SELECT CAST(dayofweek(order_date) + 1 AS VARCHAR) || '-' || dayname(order_date) AS weekday, CAST(total_due AS DOUBLE) AS v
           FROM {ORDERS} WHERE total_due < 5000),
q AS (SELECT weekday, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.weekday, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, min(v.v) FILTER (WHERE v.v >= f.lo) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= f.hi) AS upper_whisker, CAST(count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS BIGINT) AS outlier_count
FROM f JOIN v ON v.weekday = f.weekday GROUP BY f.weekday, f.n, f.q1, f.median, f.q3
"""

FREIGHT_TRENDLINE = f"""
WITH o AS (SELECT CAST(sub_total AS DOUBLE) AS x, CAST(freight AS DOUBLE) AS y FROM {ORDERS})
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM o
"""

REVENUE_HEATMAP = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year,
       {", ".join(f'CAST(ROUND(sum(total_due) FILTER (WHERE month(order_date) = {m}), 0) AS DECIMAL(38,0)) AS "{m}"' for m in range(1, 13))}
FROM {ORDERS} GROUP BY 1
"""

# ---------------------------------------------------------------- dashboard cards over the star

_CALENDAR_DAY = "CASE WHEN CAST(f.order_date AS DATE) >= DATE '2010-01-01' AND CAST(f.order_date AS DATE) < DATE '2031-01-01' THEN CAST(f.order_date AS DATE) END"

BI_REVENUE_BY_CUSTOMER_TYPE = f"""
SELECT CASE WHEN a.customer_id IS NULL THEN NULL WHEN a.person_id IS NOT NULL THEN 'individual' WHEN a.store_id IS NOT NULL THEN 'store' ELSE 'unknown' END AS customer_type,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS net_amount, CAST(count(*) AS BIGINT) AS line_count
FROM {FACT} f LEFT JOIN {ACCOUNTS} a ON a.customer_id = f.customer_id GROUP BY 1
"""

BI_REVENUE_BY_MONTH = f"""
SELECT CAST(date_trunc('month', {_CALENDAR_DAY}) AS DATE) AS month_start, CAST(sum(f.line_total) AS DECIMAL(38,6)) AS net_amount,
       CAST(count(*) AS BIGINT) AS line_count
FROM {FACT} f GROUP BY 1
"""

BI_TOP_PRODUCTS = f"""
WITH g AS (SELECT p.name AS product_name, sum(f.line_total) AS net_amount, count(*) AS line_count
           FROM {FACT} f LEFT JOIN products p ON p.product_id = f.product_id WHERE p.name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY net_amount DESC, product_name) AS INTEGER) AS rank, product_name,
       CAST(net_amount AS DECIMAL(38,6)) AS net_amount, CAST(line_count AS BIGINT) AS line_count
FROM g QUALIFY rank <= 10
"""

BI_REGION_QUARTER = f"""
SELECT CAST(year({_CALENDAR_DAY}) AS INTEGER) AS year, CAST(quarter({_CALENDAR_DAY}) AS INTEGER) AS quarter, t.group_name AS region_group,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS net_amount
FROM {FACT} f LEFT JOIN territories t ON t.territory_id = f.territory_id GROUP BY 1, 2, 3
"""

BI_SALES_LEADERBOARD = f"""
SELECT r.business_entity_id AS sales_person_id, {FULL_NAME.format(p='pe')} AS sales_person_name,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS net_amount, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customer_count
FROM {FACT} f JOIN sales_reps r ON r.business_entity_id = f.sales_person_id
LEFT JOIN people pe ON pe.business_entity_id = r.business_entity_id
WHERE f.online_order_flag = false AND pe.business_entity_id IS NOT NULL AND {FULL_NAME.format(p='pe')} <> ''
GROUP BY 1, 2
"""

FACT_COLUMNS = f"""
SELECT md5(CAST(CAST(f.order_date AS DATE) AS VARCHAR)) AS date_key, md5(CAST(f.customer_id AS VARCHAR)) AS customer_key,
       md5(CAST(f.product_id AS VARCHAR)) AS product_key,
       CASE WHEN f.territory_id IS NOT NULL THEN md5(CAST(f.territory_id AS VARCHAR)) END AS territory_key,
       CASE WHEN f.sales_person_id IS NOT NULL THEN md5(CAST(f.sales_person_id AS VARCHAR)) END AS sales_person_key,
       f.sales_order_id, f.sales_order_detail_id, f.sales_order_number, {STATUS_NAME.format(s='f.status')} AS order_status,
       f.online_order_flag AS is_online, f.order_qty, f.unit_price, f.unit_price_discount, f.line_total,
       CAST(f.unit_price * f.order_qty AS DECIMAL(25,4)) AS gross_amount,
       CAST(f.unit_price * f.order_qty * f.unit_price_discount AS DECIMAL(31,8)) AS discount_amount,
       f.line_total AS net_amount
FROM {FACT} f
"""

FACT_SALES = FACT_COLUMNS

BI_DRILL_THROUGH = f"""
{FACT_COLUMNS}
JOIN territories t ON t.territory_id = f.territory_id
JOIN products p ON p.product_id = f.product_id JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id
JOIN categories c ON c.product_category_id = s.product_category_id
WHERE t.group_name = 'Europe' AND c.name = 'Cycles'
"""

BI_REGION_CATEGORY = f"""
SELECT t.group_name AS region_group, c.name AS category_name, CAST(sum(f.line_total) AS DECIMAL(38,6)) AS net_amount,
       CAST(count(*) AS BIGINT) AS line_count
FROM {FACT} f LEFT JOIN territories t ON t.territory_id = f.territory_id
LEFT JOIN products p ON p.product_id = f.product_id LEFT JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id
LEFT JOIN categories c ON c.product_category_id = s.product_category_id
GROUP BY 1, 2
"""

INSERT_ROWS = "SELECT member_id, full_name AS member_name, 'standard' AS membership_tier, true AS is_active FROM members"

# ---------------------------------------------------------------- lookups and pages

ACCOUNT_VERSION_AT_ORDER = f"""
WITH a AS (SELECT DISTINCT customer_id, territory_id, modified_date FROM customer_accounts)
SELECT o.sales_order_id, o.customer_id, o.order_date, a.territory_id, a.modified_date AS account_modified_at,
       o.territory_id AS order_territory_id
FROM {ORDERS} o ASOF JOIN a ON a.customer_id = o.customer_id AND o.order_date >= a.modified_date
"""

ORDERS_IN_EURO = f"""
WITH r AS (SELECT rate_date, rate FROM currency_rates WHERE from_currency_code = 'USD' AND to_currency_code = 'EUR'
           QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY modified_date DESC, currency_rate_id DESC) = 1),
o AS (SELECT sales_order_id, CAST(order_date AS DATE) AS order_date, total_due FROM {ORDERS})
SELECT o.*, r.rate_date, r.rate, CAST(o.total_due * r.rate AS DECIMAL(32,10)) AS total_eur
FROM o ASOF JOIN r ON o.order_date >= r.rate_date
"""

CATALOG_HIERARCHY_WALK = """
WITH RECURSIVE nodes AS (
    SELECT 'category' AS node_type, product_category_id AS node_id, NULL::VARCHAR AS parent_type, NULL::INTEGER AS parent_id, name FROM categories
    UNION ALL SELECT 'subcategory', product_subcategory_id, 'category', product_category_id, name FROM subcategories
    UNION ALL SELECT 'product', product_id, 'subcategory', product_subcategory_id, name FROM products),
walk AS (
    SELECT node_type, node_id, parent_id, 1 AS level, name AS path FROM nodes WHERE node_type = 'category'
    UNION ALL
    SELECT n.node_type, n.node_id, n.parent_id, w.level + 1, w.path || ' > ' || coalesce(n.name, '')
    FROM nodes n JOIN walk w ON n.parent_type = w.node_type AND n.parent_id = w.node_id)
SELECT node_type, CAST(node_id AS INTEGER) AS node_id, CAST(parent_id AS INTEGER) AS parent_id, CAST(level AS INTEGER) AS level, path FROM walk
"""

BOOK_KEYWORD_SEARCH = """
SELECT book_id, title, author, genre, published_year FROM books
WHERE lower(title) LIKE '%dra%' OR lower(author) LIKE '%qua%'
"""

DEAREST_PRODUCTS_PER_CATEGORY = """
WITH p AS (SELECT c.product_category_id, c.name AS category_name, p.product_id, p.name AS product_name, p.list_price
           FROM products p JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id
           JOIN categories c ON c.product_category_id = s.product_category_id WHERE p.list_price <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category_id ORDER BY list_price DESC, product_id) AS rank FROM p)
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, list_price FROM r WHERE rank <= 3
"""

LARGEST_ORDER_PER_CUSTOMER = f"""
SELECT sales_order_id, customer_id, CAST(order_date AS DATE) AS order_date, total_due FROM {ORDERS} o
WHERE total_due = (SELECT max(total_due) FROM {ORDERS} i WHERE i.customer_id = o.customer_id)
"""

ORDERS_ABOVE_AVERAGE = f"""
SELECT sales_order_id, customer_id, total_due FROM {ORDERS}
WHERE total_due * (SELECT count(*) FROM {ORDERS}) > (SELECT sum(total_due) FROM {ORDERS})
"""

CATALOG_SALES_COVERAGE = f"""
WITH s AS (SELECT product_id, count(*) AS n, sum(line_total) AS r FROM {LINES} GROUP BY 1)
SELECT CAST(coalesce(p.product_id, s.product_id) AS INTEGER) AS product_id, p.product_id IS NOT NULL AS in_catalog, p.name AS product_name,
       CAST(coalesce(s.n, 0) AS BIGINT) AS line_count, CAST(coalesce(s.r, 0) AS DECIMAL(38,6)) AS revenue
FROM products p FULL OUTER JOIN s ON s.product_id = p.product_id
"""

CUSTOMER_ORDER_HISTORY = f"""
SELECT sales_order_id, CAST(order_date AS DATE) AS order_date, {STATUS_NAME.format(s='status')} AS status_name, total_due
FROM {ORDERS} WHERE customer_id = 1001 AND CAST(order_date AS DATE) >= DATE '2024-01-01' AND CAST(order_date AS DATE) < DATE '2025-01-01'
"""

LATEST_ORDER_PER_CUSTOMER = f"""
SELECT customer_id, sales_order_id, CAST(order_date AS DATE) AS order_date, total_due FROM {ORDERS}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, sales_order_id DESC) = 1
"""

KPI_METRIC_ROWS = f"""
WITH k AS ({KPI_SUMMARY})
SELECT 'order_count' AS metric, CAST(order_count AS VARCHAR) AS value FROM k
UNION ALL SELECT 'revenue', CAST(revenue AS VARCHAR) FROM k
UNION ALL SELECT 'revenue_millions', CAST(revenue_millions AS VARCHAR) FROM k
UNION ALL SELECT 'avg_order_value', CAST(avg_order_value AS VARCHAR) FROM k
UNION ALL SELECT 'customer_count', CAST(customer_count AS VARCHAR) FROM k
"""

PRICE_SPREAD_BY_SUBCATEGORY = """
SELECT product_subcategory_id, CAST(count(*) AS BIGINT) AS product_count, CAST(avg(list_price) AS DOUBLE) AS avg_list_price,
       stddev_samp(CAST(list_price AS DOUBLE)) AS stddev_list_price
FROM products WHERE product_subcategory_id IS NOT NULL GROUP BY 1
"""

ORDER_PAGE = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CAST(order_date AS DATE) DESC, sales_order_id DESC) AS BIGINT) AS position,
         sales_order_id, CAST(order_date AS DATE) AS order_date, customer_id, total_due FROM {ORDERS})
WHERE position > 100 AND position <= 150
"""

TRACKING_NUMBER_PARTS = """
SELECT sales_order_detail_id, carrier_tracking_number, split_part(carrier_tracking_number, '-', 1) AS part_1,
       split_part(carrier_tracking_number, '-', 2) AS part_2, split_part(carrier_tracking_number, '-', 3) AS part_3,
       regexp_full_match(carrier_tracking_number, '[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{2}') AS well_formed
FROM order_lines WHERE carrier_tracking_number IS NOT NULL
"""

# ---------------------------------------------------------------- marts

DIM_CUSTOMER = f"""
SELECT md5(CAST(a.customer_id AS VARCHAR)) AS customer_key, a.customer_id,
       CASE WHEN a.person_id IS NOT NULL THEN 'individual' WHEN a.store_id IS NOT NULL THEN 'store' ELSE 'unknown' END AS customer_type,
       CASE WHEN pe.business_entity_id IS NOT NULL THEN {FULL_NAME.format(p='pe')} END AS customer_name,
       pe.first_name, pe.last_name, pe.email_promotion, a.territory_id, a.store_id
FROM {ACCOUNTS} a LEFT JOIN people pe ON pe.business_entity_id = a.person_id
"""

DIM_SALES_TERRITORY = """
SELECT md5(CAST(territory_id AS VARCHAR)) AS territory_key, territory_id, name AS territory_name, country_region_code, group_name AS region_group
FROM territories
"""

DIM_SALES_PERSON = f"""
SELECT md5(CAST(r.business_entity_id AS VARCHAR)) AS sales_person_key, r.business_entity_id AS sales_person_id,
       CASE WHEN pe.business_entity_id IS NOT NULL THEN {FULL_NAME.format(p='pe')} END AS sales_person_name,
       r.territory_id, r.sales_quota, r.commission_pct, r.sales_ytd, r.sales_last_year
FROM sales_reps r LEFT JOIN people pe ON pe.business_entity_id = r.business_entity_id
"""

FACT_ORDERS = f"""
WITH s AS (SELECT sales_order_id, count(*) AS n, sum(order_qty) AS q, sum(line_total) AS a FROM {LINES} GROUP BY 1)
SELECT o.sales_order_id, md5(CAST(CAST(o.order_date AS DATE) AS VARCHAR)) AS date_key, md5(CAST(o.customer_id AS VARCHAR)) AS customer_key,
       CASE WHEN o.territory_id IS NOT NULL THEN md5(CAST(o.territory_id AS VARCHAR)) END AS territory_key,
       CASE WHEN o.sales_person_id IS NOT NULL THEN md5(CAST(o.sales_person_id AS VARCHAR)) END AS sales_person_key,
       {STATUS_NAME.format(s='o.status')} AS order_status, o.online_order_flag AS is_online,
       CAST(coalesce(s.n, 0) AS BIGINT) AS line_count, CAST(coalesce(s.q, 0) AS BIGINT) AS total_qty,
       CAST(coalesce(s.a, 0) AS DECIMAL(38,6)) AS lines_amount, o.sub_total AS subtotal_amount, o.tax_amt AS tax_amount,
       o.freight AS freight_amount, o.total_due AS total_amount
FROM {ORDERS} o LEFT JOIN s ON s.sales_order_id = o.sales_order_id
"""

_CURRENCY = "coalesce(r.to_currency_code, 'USD')"

DIM_CURRENCY = f"""
SELECT md5(coalesce(CAST(o.currency_rate_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS currency_key, o.currency_rate_id,
       {_CURRENCY} AS currency_code, r.currency_rate_id IS NULL AS is_default
FROM (SELECT DISTINCT currency_rate_id FROM {ORDERS}) o LEFT JOIN currency_rates r ON r.currency_rate_id = o.currency_rate_id
"""

SALES_BY_CURRENCY = f"""
SELECT {_CURRENCY} AS currency_code, CAST(count(DISTINCT l.sales_order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(l.line_total) AS DECIMAL(38,6)) AS net_amount
FROM {LINES} l JOIN {ORDERS} o ON o.sales_order_id = l.sales_order_id LEFT JOIN currency_rates r ON r.currency_rate_id = o.currency_rate_id
GROUP BY 1
"""

LINE_COST_ALLOCATION = f"""
WITH f AS (SELECT l.sales_order_id, l.sales_order_detail_id, l.line_total, o.tax_amt, o.freight
           FROM {LINES} l JOIN {ORDERS} o ON o.sales_order_id = l.sales_order_id),
s AS (SELECT *, sum(line_total) OVER (PARTITION BY sales_order_id) AS total,
             max(sales_order_detail_id) OVER (PARTITION BY sales_order_id) AS last_line FROM f),
r AS (SELECT *, coalesce({R('tax_amt * line_total', 'total', 4)}, 0) AS t, coalesce({R('freight * line_total', 'total', 4)}, 0) AS fr FROM s),
o AS (SELECT *, sum(CASE WHEN sales_order_detail_id <> last_line THEN t ELSE 0 END) OVER (PARTITION BY sales_order_id) AS t_others,
             sum(CASE WHEN sales_order_detail_id <> last_line THEN fr ELSE 0 END) OVER (PARTITION BY sales_order_id) AS f_others FROM r)
SELECT sales_order_id, sales_order_detail_id, line_total,
       CAST(CASE WHEN sales_order_detail_id = last_line THEN tax_amt - t_others ELSE t END AS DECIMAL(38,4)) AS allocated_tax,
       CAST(CASE WHEN sales_order_detail_id = last_line THEN freight - f_others ELSE fr END AS DECIMAL(38,4)) AS allocated_freight
FROM o
"""

_LOANS = "(SELECT DISTINCT * FROM loans)"

BOOK_POPULARITY = f"""
WITH l AS (SELECT *, returned_at - loaned_at AS days, returned_at IS NULL AS is_open FROM {_LOANS}),
a AS (SELECT book_id, count(*) AS n, count(DISTINCT member_id) AS u, count(*) FILTER (WHERE is_open) AS o,
             sum(days) FILTER (WHERE NOT is_open) AS t, avg(days) FILTER (WHERE NOT is_open) AS m, max(loaned_at) AS last
      FROM l GROUP BY 1)
SELECT b.book_id, b.title, b.author, b.genre, b.published_year, CAST(coalesce(a.n, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(a.u, 0) AS BIGINT) AS unique_borrowers, CAST(coalesce(a.o, 0) AS BIGINT) AS open_loans,
       CAST(coalesce(a.t, 0) AS BIGINT) AS total_days_borrowed, CAST(a.m AS DOUBLE) AS avg_days_borrowed, a.last AS last_loaned_at
FROM books b LEFT JOIN a ON a.book_id = b.book_id
"""

BOOK_RECOMMENDATIONS = """
WITH b AS (SELECT DISTINCT member_id, book_id FROM loans WHERE book_id IN (SELECT book_id FROM books) AND member_id IN (SELECT member_id FROM members)),
n AS (SELECT book_id, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT x.book_id, y.book_id AS other, CAST(round(count(*) / sqrt(any_value(nx.n) * any_value(ny.n)), 6) AS DECIMAL(38,6)) AS similarity
      FROM b x JOIN b y ON x.member_id = y.member_id AND x.book_id <> y.book_id JOIN n nx ON nx.book_id = x.book_id JOIN n ny ON ny.book_id = y.book_id
      GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY x.book_id ORDER BY similarity DESC, other) <= 50),
c AS (SELECT b.member_id, s.other AS book_id, sum(s.similarity) AS score FROM b JOIN s ON s.book_id = b.book_id
      WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.member_id = b.member_id AND h.book_id = s.other) GROUP BY 1, 2)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, book_id) AS INTEGER) AS rank, book_id,
       CAST(score AS DECIMAL(38,6)) AS score
FROM c QUALIFY rank <= 10
"""

MEMBER_ACTIVITY = f"""
WITH l AS (SELECT *, returned_at - loaned_at AS days, returned_at IS NULL AS is_open FROM {_LOANS}),
a AS (SELECT member_id, count(*) AS n, count(*) FILTER (WHERE is_open) AS o, avg(days) FILTER (WHERE NOT is_open) AS m,
             max(loaned_at) AS last FROM l GROUP BY 1)
SELECT mb.member_id, mb.full_name, mb.membership_tier, mb.joined_at, CAST(coalesce(a.n, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(a.o, 0) AS BIGINT) AS open_loans, CAST(a.m AS DOUBLE) AS avg_days_borrowed, a.last AS last_loaned_at
FROM members mb LEFT JOIN a ON a.member_id = mb.member_id
"""

# ---------------------------------------------------------------- checks

CHECK_NOT_NULL = "SELECT * FROM customer_accounts WHERE territory_id IS NULL"
CHECK_UNIQUE = "SELECT sales_order_id AS value, CAST(count(*) AS BIGINT) AS n_rows FROM order_headers WHERE sales_order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
CHECK_UNIQUE_COMBINATION = (
    "SELECT sales_order_id, sales_order_detail_id, CAST(count(*) AS BIGINT) AS n_rows FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1"
)
CHECK_ACCEPTED_VALUES = "SELECT * FROM territories WHERE group_name IS NOT NULL AND group_name NOT IN ('North America', 'Europe', 'Pacific')"
CHECK_RELATIONSHIPS = "SELECT * FROM order_lines l WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)"
CHECK_EXPRESSION = "SELECT * FROM order_lines WHERE NOT coalesce(order_qty > 0, true)"
CHECK_NOT_EMPTY_STRING = (
    "SELECT * FROM people WHERE first_name IS NULL OR NOT regexp_matches(first_name, "
    "'[^\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')"
)
CHECK_ORDER_TOTAL_MATCHES_LINES = f"""
WITH s AS (SELECT sales_order_id, sum(line_total) AS lines_sum FROM {LINES} GROUP BY 1)
SELECT o.sales_order_id, o.sub_total AS subtotal_amount, CAST(s.lines_sum AS DECIMAL(38,6)) AS lines_sum,
       CAST(abs(o.sub_total - s.lines_sum) AS DECIMAL(38,6)) AS diff
FROM {ORDERS} o JOIN s ON s.sales_order_id = o.sales_order_id WHERE abs(o.sub_total - s.lines_sum) > 0.01
"""
CHECK_FACT_SUBTOTAL = f"""
WITH s AS (SELECT sales_order_id, sum(line_total) AS fact_subtotal FROM {FACT} GROUP BY 1)
SELECT o.sales_order_id, o.sub_total AS subtotal_amount, CAST(s.fact_subtotal AS DECIMAL(38,6)) AS fact_subtotal,
       CAST(abs(o.sub_total - s.fact_subtotal) AS DECIMAL(38,6)) AS diff
FROM {ORDERS} o JOIN s ON s.sales_order_id = o.sales_order_id WHERE abs(o.sub_total - s.fact_subtotal) > 0.01
"""
CHECK_ROW_COUNTS = f"""
SELECT 'order_headers' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'stg_sales_order_header', count(*) FROM order_headers
UNION ALL SELECT 'stg_sales_order_detail', count(*) FROM order_lines
UNION ALL SELECT 'current_lines', count(DISTINCT sales_order_detail_id) FROM order_lines
UNION ALL SELECT 'fact_sales', count(*) FROM {FACT}
"""

# ---------------------------------------------------------------- staging views

STG_CUSTOMER = """
SELECT customer_id, person_id, store_id, territory_id,
       CASE WHEN person_id IS NOT NULL THEN 'individual' WHEN store_id IS NOT NULL THEN 'store' ELSE 'unknown' END AS customer_type,
       modified_date AS source_modified_at
FROM customer_accounts
"""
STG_PERSON = f"""
SELECT business_entity_id AS person_id, person_type, title, first_name, middle_name, last_name, suffix,
       {FULL_NAME.format(p='people')} AS full_name, email_promotion, modified_date AS source_modified_at
FROM people
"""
STG_SALES_ORDER_HEADER = f"""
SELECT sales_order_id, revision_number, customer_id, sales_person_id, territory_id, CAST(order_date AS DATE) AS order_date,
       CAST(due_date AS DATE) AS due_date, CAST(ship_date AS DATE) AS ship_date, online_order_flag AS is_online,
       sales_order_number, purchase_order_number, account_number, sub_total AS subtotal_amount, tax_amt AS tax_amount,
       freight AS freight_amount, total_due AS total_amount, CAST(sub_total + tax_amt + freight AS DECIMAL(21,4)) AS computed_total,
       status, {STATUS_NAME.format(s='status')} AS status_name, modified_date AS source_modified_at
FROM order_headers
"""
STG_LOANS = """
SELECT loan_id, book_id, member_id, loaned_at, returned_at, CAST(returned_at - loaned_at AS INTEGER) AS days_borrowed,
       returned_at IS NULL AS is_open
FROM loans
"""

ENFORCE_CONSTRAINTS = """
SELECT 'check_territory_id_between_1_and_12' AS constraint_name, CAST(count(*) FILTER (WHERE NOT coalesce(territory_id BETWEEN 1 AND 12, true)) AS BIGINT) AS violations FROM customer_accounts
UNION ALL SELECT 'not_null_account_number', count(*) FILTER (WHERE account_number IS NULL) FROM customer_accounts
UNION ALL SELECT 'primary_key_customer_id', coalesce(sum(n) FILTER (WHERE customer_id IS NULL OR n > 1), 0)
          FROM (SELECT customer_id, count(*) AS n FROM customer_accounts GROUP BY 1)
"""

PRODUCT_LINE_SUMMARY = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(line_total) AS DECIMAL(38,6)) AS revenue,
       {R('sum(line_total)', 'count(*)', 2)} AS avg_line_revenue
FROM {LINES} GROUP BY 1
"""


# ---------------------------------------------------------------- relational building blocks

SCAN_VALUES = f"""
WITH labels AS (SELECT * FROM (VALUES (1, 'in process'), (2, 'approved'), (3, 'backordered'), (4, 'rejected'), (5, 'shipped'), (6, 'cancelled')) v(status, status_label)),
per AS (SELECT status, count(*) AS n, sum(total_due) AS revenue FROM {ORDERS} GROUP BY 1)
SELECT per.status, coalesce(labels.status_label, 'unknown') AS status_label, CAST(per.n AS BIGINT) AS order_count,
       CAST(per.revenue AS DECIMAL(29,4)) AS revenue
FROM per LEFT JOIN labels ON labels.status = per.status
"""

SCAN_RANGE = f"""
WITH o AS (SELECT CAST(order_date AS DATE) AS day FROM {ORDERS}),
days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) FROM o), (SELECT max(day) FROM o) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT days.day, CAST(count(o.day) AS BIGINT) AS order_count FROM days LEFT JOIN o ON o.day = days.day GROUP BY 1
"""

PROJECT = f"""
SELECT sales_order_id, CAST(order_date AS DATE) AS order_date, total_due,
       CAST(total_due - tax_amt - freight AS DECIMAL(21,4)) AS goods_amount, {R('100 * tax_amt', 'sub_total', 2)} AS tax_pct
FROM {ORDERS}
"""

PROJECT_EXCLUDE = "SELECT * EXCLUDE (credit_card_id, credit_card_approval_code, comment) FROM order_headers"

PROJECT_REPLACE = "SELECT * REPLACE (trim(name, ' ') AS name, trim(style, ' ') AS style, trim(class, ' ') AS class) FROM products"

PROJECT_COLUMNS = """
SELECT min(order_date) AS min_order_date, min(due_date) AS min_due_date, min(ship_date) AS min_ship_date, min(modified_date) AS min_modified_date,
       max(order_date) AS max_order_date, max(due_date) AS max_due_date, max(ship_date) AS max_ship_date, max(modified_date) AS max_modified_date
FROM order_headers
"""

FILTER_COMPARE = f"""
SELECT sales_order_id, CAST(order_date AS DATE) AS order_day, CAST(ship_date AS DATE) AS ship_day, status FROM {ORDERS}
WHERE CAST(ship_date AS DATE) - CAST(order_date AS DATE) > 7 AND status NOT IN (4, 6)
"""

FILTER_BETWEEN = f"SELECT sales_order_id, customer_id, total_due FROM {ORDERS} WHERE total_due BETWEEN 1000 AND 5000"

FILTER_IN = f"SELECT sales_order_id, status, {STATUS_NAME.format(s='status')} AS status_name FROM {ORDERS} WHERE status IN (3, 4, 6)"

FILTER_LIKE = "SELECT product_id, product_number, name FROM products WHERE product_number LIKE 'FI-%'"

FILTER_NULL = f"""
SELECT sales_order_id, ship_date IS NULL AS unshipped, territory_id IS NULL AS no_territory FROM {ORDERS}
WHERE ship_date IS NULL OR territory_id IS NULL
"""

CASE_WHEN = f"""
SELECT sales_order_id, CASE status WHEN 5 THEN 'done' WHEN 1 THEN 'open' WHEN 2 THEN 'open' WHEN 3 THEN 'open' END AS stage,
       CASE WHEN total_due >= 10000 THEN 'large' WHEN total_due >= 1000 THEN 'medium' ELSE 'small' END AS size
FROM {ORDERS}
"""

JOIN_INNER = f"""
SELECT l.sales_order_detail_id, l.product_id, p.name AS product_name, p.list_price, l.unit_price
FROM {LINES} l JOIN products p ON p.product_id = l.product_id
"""

JOIN_LEFT = """
SELECT p.product_id, p.product_subcategory_id, s.name AS subcategory_name
FROM products p LEFT JOIN subcategories s ON s.product_subcategory_id = p.product_subcategory_id
"""

JOIN_RIGHT = """
SELECT s.product_subcategory_id, s.name AS subcategory_name, s.product_category_id, c.name AS category_name
FROM categories c RIGHT JOIN subcategories s ON s.product_category_id = c.product_category_id
"""

JOIN_SEMI_IN = f"""
SELECT sales_order_id, customer_id, total_due FROM {ORDERS}
WHERE customer_id IN (SELECT customer_id FROM {ACCOUNTS} WHERE store_id IS NOT NULL)
"""

JOIN_SEMI_EXISTS = "SELECT product_id, name FROM products p WHERE EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)"

AGG_HAVING = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(total_due) AS DECIMAL(29,4)) AS spend
FROM {ORDERS} GROUP BY 1 HAVING count(*) > 5
"""

SELECT_DISTINCT = f"SELECT DISTINCT territory_id, online_order_flag FROM {ORDERS}"

AGG_CONDITIONAL = f"""
SELECT territory_id, CAST(count(CASE WHEN online_order_flag THEN 1 END) AS BIGINT) AS online_orders,
       CAST(count(CASE WHEN NOT online_order_flag THEN 1 END) AS BIGINT) AS offline_orders,
       CAST(sum(CASE WHEN status = 6 THEN total_due ELSE 0 END) AS DECIMAL(29,4)) AS cancelled_value
FROM {ORDERS} GROUP BY 1
"""

UNPIVOT = """
SELECT territory_id, measure, amount FROM (UNPIVOT territories ON sales_ytd, sales_last_year, cost_ytd, cost_last_year INTO NAME measure VALUE amount)
"""

WINDOW_RANK = """
SELECT product_id, product_subcategory_id, list_price,
       CAST(rank() OVER w AS INTEGER) AS price_rank, CAST(dense_rank() OVER w AS INTEGER) AS price_dense_rank
FROM products WHERE product_subcategory_id IS NOT NULL
WINDOW w AS (PARTITION BY product_subcategory_id ORDER BY list_price DESC)
"""

WINDOW_WHOLE_TABLE = f"""
WITH o AS (SELECT sales_order_id, total_due FROM {ORDERS}),
t AS (SELECT sum(total_due) AS s, count(*) AS n FROM o)
SELECT o.sales_order_id, o.total_due, {R('t.s', 't.n', 2)} AS avg_total,
       CAST(o.total_due - {R('t.s', 't.n', 2)} AS DECIMAL(38,4)) AS diff_from_avg, {R('100 * o.total_due', 't.s', 4)} AS pct_of_revenue
FROM o CROSS JOIN t
"""

WINDOW_OVER_AGGREGATE = f"""
WITH m AS (SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month_start, sum(total_due) AS revenue FROM {ORDERS} GROUP BY 1)
SELECT month_start, CAST(revenue AS DECIMAL(29,4)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_revenue,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM m
"""

SORT = f"""
SELECT sales_order_id, CAST(ship_date AS DATE) AS ship_day, total_due,
       CAST(row_number() OVER (ORDER BY CAST(ship_date AS DATE) ASC NULLS LAST, total_due DESC, sales_order_id) AS BIGINT) AS position
FROM {ORDERS}
"""

UNION_DISTINCT = "SELECT customer_id FROM order_headers UNION SELECT customer_id FROM customer_accounts"

UNION_ALL = f"""
WITH e AS (SELECT 'ordered' AS event, CAST(order_date AS DATE) AS day FROM {ORDERS}
           UNION ALL SELECT 'shipped', CAST(ship_date AS DATE) FROM {ORDERS} WHERE ship_date IS NOT NULL)
SELECT event, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS events FROM e GROUP BY 1, 2
"""

FN_CASE_LENGTH = "SELECT product_id, upper(name) AS upper_name, lower(name) AS lower_name, CAST(length(name) AS INTEGER) AS name_length FROM products"

FN_CONCAT = """
SELECT product_id, product_number || ' ' || color AS strict_label, concat(product_number, ' ', color) AS label,
       concat_ws(' / ', name, color, size) AS description
FROM products
"""

FN_SUBSTRING = "SELECT product_id, substring(product_number, 1, 2) AS family, substring(name, 1, 10) AS short_name FROM products"

FN_TRIM = """
SELECT business_entity_id, trim(last_name, ' ') AS last_trim, ltrim(first_name, ' ') AS first_ltrim, rtrim(first_name, ' ') AS first_rtrim
FROM people
"""

FN_REPLACE = """
SELECT sales_order_detail_id, replace(carrier_tracking_number, '-', '') AS tracking_compact
FROM order_lines WHERE carrier_tracking_number IS NOT NULL
"""

FN_TEMPORAL_INTERVAL = f"""
SELECT sales_order_id, CAST(order_date AS DATE) AS order_day, CAST(CAST(order_date AS DATE) + INTERVAL 30 DAY AS DATE) AS pay_by,
       CAST(date_trunc('month', CAST(order_date AS DATE)) + INTERVAL 1 MONTH AS DATE) AS next_month_start,
       last_day(CAST(order_date AS DATE)) AS month_end, order_date + INTERVAL 36 HOUR AS order_plus_36h
FROM {ORDERS}
"""

FN_MATH = f"""
SELECT sales_order_id, CAST(total_due - (sub_total + tax_amt + freight) AS DECIMAL(22,4)) AS total_gap,
       CAST(abs(total_due - (sub_total + tax_amt + freight)) AS DECIMAL(22,4)) AS abs_gap,
       CASE WHEN total_due = 0 THEN NULL ELSE CAST(ROUND(freight / CAST(total_due AS DECIMAL(38,10)), 3) AS DECIMAL(23,3)) END AS freight_share
FROM {ORDERS}
"""

FN_NULL_HANDLING = "SELECT business_entity_id, nullif(trim(middle_name, ' '), '') AS middle_name, coalesce(title, '') AS title FROM people"

FN_CAST = """
SELECT product_id, size, TRY_CAST(size AS INTEGER) AS size_number, CAST(ROUND(weight, 0) AS INTEGER) AS weight_units FROM products
"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "kpi_summary": KPI_SUMMARY,
    "kpi_metric_rows": KPI_METRIC_ROWS,
    "revenue_trend": REVENUE_TREND,
    "growth_yoy": GROWTH_YOY,
    "growth_mom": GROWTH_MOM,
    "territory_running_total": TERRITORY_RUNNING_TOTAL,
    "daily_moving_average": DAILY_MOVING_AVERAGE,
    "top_products": TOP_PRODUCTS,
    "category_performance": CATEGORY_PERFORMANCE,
    "category_catalog_stats": CATEGORY_CATALOG_STATS,
    "category_revenue_share": CATEGORY_REVENUE_SHARE,
    "subcategory_performance": SUBCATEGORY_PERFORMANCE,
    "category_year_pivot": CATEGORY_YEAR_PIVOT,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE,
    "territory_revenue": TERRITORY_REVENUE,
    "region_year_revenue": REGION_YEAR_REVENUE,
    "territory_scorecard": TERRITORY_SCORECARD,
    "segment_sales": SEGMENT_SALES,
    "customer_spend": CUSTOMER_SPEND,
    "customer_tiers": CUSTOMER_TIERS,
    "cohort_retention": COHORT_RETENTION,
    "rfm_segmentation": RFM_SEGMENTATION,
    "pareto_split": PARETO_SPLIT,
    "pareto_curve": PARETO_CURVE,
    "book_recommendations": BOOK_RECOMMENDATIONS,
    "orders_in_euro": ORDERS_IN_EURO,
    "dim_currency": DIM_CURRENCY,
    "sales_by_currency": SALES_BY_CURRENCY,
    "order_frequency": ORDER_FREQUENCY,
    "basket_stats": BASKET_STATS,
    "product_affinity": PRODUCT_AFFINITY,
    "seasonality_by_month": SEASONALITY_BY_MONTH,
    "seasonality_by_weekday": SEASONALITY_BY_WEEKDAY,
    "price_segments": PRICE_SEGMENTS,
    "order_value_histogram": ORDER_VALUE_HISTOGRAM,
    "weekday_box_stats": WEEKDAY_BOX_STATS,
    "freight_trendline": FREIGHT_TRENDLINE,
    "revenue_heatmap": REVENUE_HEATMAP,
    "bi_revenue_by_customer_type": BI_REVENUE_BY_CUSTOMER_TYPE,
    "bi_revenue_by_month": BI_REVENUE_BY_MONTH,
    "bi_top_products": BI_TOP_PRODUCTS,
    "bi_region_quarter": BI_REGION_QUARTER,
    "bi_sales_leaderboard": BI_SALES_LEADERBOARD,
    "bi_drill_through": BI_DRILL_THROUGH,
    "bi_region_category": BI_REGION_CATEGORY,
    "insert_rows": INSERT_ROWS,
    "fact_sales": FACT_SALES,
    "account_version_at_order": ACCOUNT_VERSION_AT_ORDER,
    "catalog_hierarchy_walk": CATALOG_HIERARCHY_WALK,
    "book_keyword_search": BOOK_KEYWORD_SEARCH,
    "dearest_products_per_category": DEAREST_PRODUCTS_PER_CATEGORY,
    "largest_order_per_customer": LARGEST_ORDER_PER_CUSTOMER,
    "orders_above_average": ORDERS_ABOVE_AVERAGE,
    "catalog_sales_coverage": CATALOG_SALES_COVERAGE,
    "customer_order_history": CUSTOMER_ORDER_HISTORY,
    "latest_order_per_customer": LATEST_ORDER_PER_CUSTOMER,
    "price_spread_by_subcategory": PRICE_SPREAD_BY_SUBCATEGORY,
    "order_page": ORDER_PAGE,
    "tracking_number_parts": TRACKING_NUMBER_PARTS,
    "dim_customer": DIM_CUSTOMER,
    "dim_sales_territory": DIM_SALES_TERRITORY,
    "dim_sales_person": DIM_SALES_PERSON,
    "fact_orders": FACT_ORDERS,
    "line_cost_allocation": LINE_COST_ALLOCATION,
    "book_popularity": BOOK_POPULARITY,
    "member_activity": MEMBER_ACTIVITY,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_expression": CHECK_EXPRESSION,
    "check_not_empty_string": CHECK_NOT_EMPTY_STRING,
    "check_order_total_matches_lines": CHECK_ORDER_TOTAL_MATCHES_LINES,
    "check_fact_subtotal": CHECK_FACT_SUBTOTAL,
    "check_row_counts": CHECK_ROW_COUNTS,
    "stg_customer": STG_CUSTOMER,
    "stg_person": STG_PERSON,
    "stg_sales_order_header": STG_SALES_ORDER_HEADER,
    "stg_loans": STG_LOANS,
    "enforce_constraints": ENFORCE_CONSTRAINTS,
    "product_line_summary": PRODUCT_LINE_SUMMARY,
    "scan_values": SCAN_VALUES,
    "scan_range": SCAN_RANGE,
    "project": PROJECT,
    "project_exclude": PROJECT_EXCLUDE,
    "project_replace": PROJECT_REPLACE,
    "project_columns": PROJECT_COLUMNS,
    "filter_compare": FILTER_COMPARE,
    "filter_between": FILTER_BETWEEN,
    "filter_in": FILTER_IN,
    "filter_like": FILTER_LIKE,
    "filter_null": FILTER_NULL,
    "case_when": CASE_WHEN,
    "join_inner": JOIN_INNER,
    "join_left": JOIN_LEFT,
    "join_right": JOIN_RIGHT,
    "join_semi_in": JOIN_SEMI_IN,
    "join_semi_exists": JOIN_SEMI_EXISTS,
    "agg_having": AGG_HAVING,
    "select_distinct": SELECT_DISTINCT,
    "agg_conditional": AGG_CONDITIONAL,
    "unpivot": UNPIVOT,
    "window_rank": WINDOW_RANK,
    "window_whole_table": WINDOW_WHOLE_TABLE,
    "window_over_aggregate": WINDOW_OVER_AGGREGATE,
    "sort": SORT,
    "union_distinct": UNION_DISTINCT,
    "union_all": UNION_ALL,
    "fn_case_length": FN_CASE_LENGTH,
    "fn_concat": FN_CONCAT,
    "fn_substring": FN_SUBSTRING,
    "fn_trim": FN_TRIM,
    "fn_replace": FN_REPLACE,
    "fn_temporal_interval": FN_TEMPORAL_INTERVAL,
    "fn_math": FN_MATH,
    "fn_null_handling": FN_NULL_HANDLING,
    "fn_cast": FN_CAST,
}
