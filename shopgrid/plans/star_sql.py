"""The star schema stated in plain SQL (DuckDB dialect), over the raw extracts.

Reports state their own SQL on top of these common table expressions; tests
run them against the extracts registered as views and compare with the jobs.
"""

# WITH-clause bodies shared by every report: deduplicated extracts, the customer
# and product dimensions merged into an empty warehouse, and the sales fact.
STAR_CTES = """
od AS (SELECT DISTINCT * FROM order_details),
so AS (SELECT DISTINCT * FROM store_orders),
cust_latest AS (
  SELECT * EXCLUDE (rn, updated_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM customer_updates) WHERE rn = 1),
cust_base AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM customers),
cust_new AS (
  SELECT (SELECT coalesce(max(customer_key), 0) FROM cust_base)
         + row_number() OVER (ORDER BY customer_id) AS customer_key, *
  FROM cust_latest WHERE customer_id NOT IN (SELECT customer_id FROM customers)),
dim_customer AS (
  SELECT b.customer_key, b.customer_id,
         CASE WHEN u.customer_id IS NULL THEN b.first_name ELSE u.first_name END AS first_name,
         CASE WHEN u.customer_id IS NULL THEN b.last_name ELSE u.last_name END AS last_name,
         CASE WHEN u.customer_id IS NULL THEN b.email ELSE u.email END AS email,
         CASE WHEN u.customer_id IS NULL THEN b.gender ELSE u.gender END AS gender,
         CASE WHEN u.customer_id IS NULL THEN b.date_of_birth ELSE u.date_of_birth END AS date_of_birth,
         CASE WHEN u.customer_id IS NULL THEN b.country ELSE u.country END AS country,
         CASE WHEN u.customer_id IS NULL THEN b.city ELSE u.city END AS city,
         CASE WHEN u.customer_id IS NULL THEN b.registration_date ELSE u.registration_date END AS registration_date
  FROM cust_base b LEFT JOIN cust_latest u ON b.customer_id = u.customer_id
  UNION ALL
  SELECT customer_key, customer_id, first_name, last_name, email, gender, date_of_birth,
         country, city, registration_date FROM cust_new),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name,
         category_id, supplier_id, cost, price
  FROM products
  WHERE category_id IN (SELECT category_id FROM categories)
    AND supplier_id IN (SELECT supplier_id FROM suppliers)),
fact AS (
  SELECT d.order_detail_id, d.order_id, CAST(o.order_date AS DATE) AS order_date,
         o.customer_id, d.product_id, o.employee_id, d.quantity, d.unit_price, d.discount,
         d.revenue,
         CAST(d.quantity * p.cost AS DECIMAL(18,2)) AS cost,
         CAST(d.revenue - CAST(d.quantity * p.cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS profit,
         o.status AS order_status
  FROM od d
  JOIN so o ON d.order_id = o.order_id
  JOIN dim_product p ON d.product_id = p.product_id
  WHERE o.order_date IS NOT NULL
    AND o.customer_id IN (SELECT customer_id FROM dim_customer)
    AND o.employee_id IN (SELECT employee_id FROM employees)),
daily AS (
  SELECT order_date AS full_date,
         CAST(year(order_date) AS INTEGER) AS year_number,
         CAST(month(order_date) AS INTEGER) AS month_number,
         monthname(order_date) AS month_name,
         CAST(quarter(order_date) AS INTEGER) AS quarter_number,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue,
         CAST(round(sum(cost), 2) AS DOUBLE) AS cost,
         CAST(round(sum(profit), 2) AS DOUBLE) AS profit,
         CAST(round(CAST(CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) * 100
                    AS DECIMAL(28,8)), 2) AS DOUBLE) AS profit_margin_percent
  FROM fact GROUP BY order_date)
"""


def with_star(body: str, ctes: str = "") -> str:
    """A full SQL statement: the star CTEs, optional extra CTEs, then the body."""
    extra = ",\n" + ctes.strip() if ctes else ""
    return "WITH " + STAR_CTES.strip() + extra + "\n" + body.strip()


def ratio2_sql(num: str, den: str, scale: str = "1") -> str:
    """SQL for num/den×scale rounded to 2 decimals, NULL when den is 0 or NULL."""
    return (f"CAST(round(CAST(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * {scale} "
            f"AS DECIMAL(28,8)), 2) AS DOUBLE)")


def money_sql(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DOUBLE)"


FACT_SALES_SQL = with_star("SELECT * FROM fact")

DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")

DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")

DIM_CATEGORY_SQL = ("SELECT row_number() OVER (ORDER BY category_id) AS category_key, "
                    "category_id, category_name FROM categories")

DIM_SUPPLIER_SQL = ("SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, "
                    "supplier_id, supplier_name, country, city FROM suppliers")

DIM_EMPLOYEE_SQL = ("SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, "
                    "employee_id, first_name, last_name, department, hire_date FROM employees")

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS full_date, CAST(day(d) AS INTEGER) AS day_number,
       CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(year(d) AS INTEGER) AS year_number,
       CAST(isodow(d) AS INTEGER) AS day_of_week_number, dayname(d) AS day_of_week_name
FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM store_orders WHERE order_date IS NOT NULL)
"""

SALES_DAILY_SQL = with_star("SELECT * FROM daily")

REJECTED_LINES_SQL = with_star("""
SELECT l.order_detail_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount, l.revenue,
       list_filter([CASE WHEN o.order_id IS NULL THEN 'unknown_order' END,
                    CASE WHEN o.order_id IS NOT NULL AND o.order_date IS NULL THEN 'no_order_date' END,
                    CASE WHEN o.order_id IS NOT NULL AND o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_updates)
                         THEN 'unknown_customer' END,
                    CASE WHEN o.order_id IS NOT NULL AND o.employee_id IS NULL
                           OR o.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee' END,
                    CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
                    CASE WHEN p.product_id IS NOT NULL AND p.category_id IS NULL
                           OR p.category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown_category' END,
                    CASE WHEN p.product_id IS NOT NULL AND p.supplier_id IS NULL
                           OR p.supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'unknown_supplier' END],
                   lambda r: r IS NOT NULL) AS reasons
FROM (SELECT DISTINCT * FROM order_details) l LEFT JOIN (SELECT DISTINCT * FROM store_orders) o USING (order_id)
LEFT JOIN products p USING (product_id) WHERE len(reasons) > 0""")
