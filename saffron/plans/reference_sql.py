"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the tables registered as views
under their own names (``order_lines``, ``report_requests``,
``sentiment_lexicon``).  The test suite runs them in DuckDB and compares the
results with the Spark jobs of the same name.  They restate the rules in
plain SQL; they are not used by the jobs themselves.
"""

# Day-first stamp rule and the cleaned transactions, shared by most queries.
_PARSED = r"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sale_date || ' ' || sale_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
             THEN try_strptime(sale_date || ' ' || sale_time, '%d/%m/%Y %H:%M') END AS ts
    FROM order_lines
)"""

_CLEAN = _PARSED + r""",
clean AS (
    SELECT
        regexp_replace(replace(replace(order_id, 'RES_ORD_', ''), '.0', ''), '^\s+|\s+$', '', 'g') AS OrderID,
        weekday_name AS DayOfWeek, category AS Category, item_name AS Description, quantity AS Quantity,
        price_per_item AS Price, gross_sales AS line_revenue, est_cost AS cost, est_profit AS profit,
        order_type AS OrderType, payment AS Payment, cancelled AS Cancelled, ts AS InvoiceDate,
        CAST(ts AS DATE) AS date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
        CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour
    FROM parsed
    WHERE cancelled = 'No' AND ts IS NOT NULL
)"""

_MARGIN = "CASE WHEN {r} = 0 THEN NULL ELSE round_even(100.0 * CAST({p} AS DOUBLE) / CAST({r} AS DOUBLE) * 10, 0) / 10 END"

CLEAN_TRANSACTIONS = "WITH" + _CLEAN + "\nSELECT * FROM clean"

_OUTCOME = _PARSED + r""",
classified AS (
    SELECT *,
        CASE WHEN cancelled = 'Yes' THEN 'cancelled'
             WHEN cancelled IS NULL OR cancelled <> 'No' THEN 'not_sale'
             WHEN ts IS NULL THEN 'bad_timestamp'
             ELSE 'kept' END AS outcome
    FROM parsed
)"""

VALIDATE_ORDER_LINES = "WITH" + _OUTCOME + """
SELECT outcome, count(*) AS lines FROM classified GROUP BY outcome"""

INTAKE_BY_FILE = "WITH" + _OUTCOME + """
SELECT source_file, count(*) AS lines,
    count(*) FILTER (WHERE outcome = 'kept') AS kept,
    count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled,
    count(*) FILTER (WHERE outcome = 'not_sale') AS not_sale,
    count(*) FILTER (WHERE outcome = 'bad_timestamp') AS bad_timestamp,
    min(received_at) AS first_received, max(received_at) AS last_received,
    CAST(max(CASE WHEN outcome = 'kept' THEN CAST(received_at AS DATE) - CAST(ts AS DATE) END) AS INTEGER) AS max_delay_days
FROM classified GROUP BY source_file"""

REMOVE_RESENT_LINES = "WITH" + _PARSED + """,
once AS (SELECT *, count(*) AS copies FROM parsed WHERE cancelled = 'No' AND ts IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, CAST(source_file IS DISTINCT FROM first_value(source_file) OVER (
        PARTITION BY order_id, sale_date, weekday_name, sale_time, category, item_name, quantity, price_per_item,
            gross_sales, est_cost, est_profit, order_type, payment, cancelled
        ORDER BY received_at, source_file) AS INTEGER) AS again
    FROM once
)
SELECT strftime(ts, '%Y-%m') AS month, CAST(sum(copies) AS BIGINT) AS lines, CAST(sum(copies - 1) AS BIGINT) AS double_sent,
    CAST(sum(again) AS BIGINT) AS resent, coalesce(sum(gross_sales * copies), 0) AS revenue,
    coalesce(sum(gross_sales * (copies - 1 + again)), 0) AS removed_revenue
FROM marked GROUP BY 1"""

ITEMS_BOUGHT_TOGETHER = "WITH" + _CLEAN + """,
bought AS (SELECT DISTINCT OrderID, Description FROM clean WHERE OrderID IS NOT NULL AND Description IS NOT NULL),
sold AS (SELECT Description, CAST(count(*) AS DOUBLE) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.Description AS item_a, b.Description AS item_b, count(*) AS orders
    FROM bought a JOIN bought b ON a.OrderID = b.OrderID AND a.Description < b.Description GROUP BY 1, 2
),
total AS (SELECT count(DISTINCT OrderID) AS n FROM bought)
SELECT item_a, item_b, orders, orders / total.n AS support, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
    orders * total.n / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.Description = item_a JOIN sold b ON b.Description = item_b, total"""

CANCELLATION_RATE = "WITH" + _PARSED + """
SELECT count(*) AS lines, count(*) FILTER (WHERE cancelled = 'Yes') AS cancelled,
    CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE cancelled = 'Yes')) / count(*) END AS cancel_rate
FROM parsed WHERE ts IS NOT NULL"""

DATASET_PROFILE = "WITH" + _CLEAN + """
SELECT count(*) AS lines, count(DISTINCT OrderID) AS orders, count(DISTINCT Description) AS items,
    count(DISTINCT Category) AS categories, coalesce(sum(line_revenue), 0) AS revenue,
    coalesce(sum(profit), 0) AS profit, min(date) AS first_date, max(date) AS last_date
FROM clean"""

FILTER_OPTIONS = "WITH" + _CLEAN + """
SELECT min(date) AS min_date, max(date) AS max_date,
    list_sort(list_distinct(list(OrderType) FILTER (WHERE OrderType IS NOT NULL))) AS order_types,
    list_sort(list_distinct(list(Category) FILTER (WHERE Category IS NOT NULL))) AS categories
FROM clean"""

SALES_KPIS = "WITH" + _CLEAN + """,
k AS (
    SELECT count(*) AS lines, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS items_sold
    FROM clean
)
SELECT lines, revenue, profit, orders,
    CASE WHEN orders > 0 THEN CAST(revenue AS DOUBLE) / orders ELSE 0 END AS revenue_per_order,
    CASE WHEN revenue <= 0 THEN 0 ELSE 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
    items_sold
FROM k"""

DAILY_SALES = "WITH" + _CLEAN + """
SELECT date, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
    coalesce(sum(Quantity), 0) AS quantity, count(DISTINCT OrderID) AS n_orders
FROM clean GROUP BY date"""

_MONTHLY_BODY = """,
m AS (
    SELECT strftime(date, '%Y-%m') AS month, coalesce(sum(line_revenue), 0) AS revenue,
        coalesce(sum(profit), 0) AS profit, coalesce(sum(cost), 0) AS cost,
        count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS items_sold
    FROM clean {where} GROUP BY 1
)
SELECT month, revenue, profit, cost, """ + _MARGIN.format(p="profit", r="revenue") + """ AS margin_pct,
    orders, items_sold FROM m"""

MONTHLY_SUMMARY = "WITH" + _CLEAN + _MONTHLY_BODY.format(where="")
DELIVERY_MONTHLY_SUMMARY = "WITH" + _CLEAN + _MONTHLY_BODY.format(where="WHERE OrderType = 'Delivery'")

MONTHLY_BY_ORDER_TYPE = "WITH" + _CLEAN + """
SELECT strftime(date, '%Y-%m') AS month, OrderType, coalesce(sum(line_revenue), 0) AS revenue
FROM clean WHERE OrderType IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_WEEKDAY = "WITH" + _CLEAN + """
SELECT day_of_week, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][day_of_week + 1] AS day_name,
    coalesce(sum(line_revenue), 0) AS revenue
FROM clean GROUP BY day_of_week"""

REVENUE_BY_HOUR = "WITH" + _CLEAN + """
SELECT hour, coalesce(sum(line_revenue), 0) AS revenue FROM clean GROUP BY hour"""

REVENUE_HEATMAP = "WITH" + _CLEAN + """,
d AS (SELECT DISTINCT day_of_week FROM clean),
h AS (SELECT DISTINCT hour FROM clean),
c AS (SELECT day_of_week, hour, sum(line_revenue) AS revenue FROM clean GROUP BY 1, 2)
SELECT d.day_of_week, h.hour, coalesce(c.revenue, 0) AS revenue
FROM d CROSS JOIN h LEFT JOIN c ON c.day_of_week = d.day_of_week AND c.hour = h.hour"""

DAILY_SALES_BY_ORDER_TYPE = "WITH" + _CLEAN + """
SELECT date, OrderType, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
    coalesce(sum(Quantity), 0) AS quantity, count(DISTINCT OrderID) AS n_orders
FROM clean WHERE OrderType IS NOT NULL GROUP BY 1, 2"""

TOP_ITEMS = "WITH" + _CLEAN + """,
i AS (
    SELECT Description, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS quantity
    FROM clean WHERE Description IS NOT NULL GROUP BY 1
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Description) AS INTEGER) AS rank, *
    FROM i) WHERE rank <= 10"""

_PRODUCTS = _CLEAN + """,
products AS (
    SELECT Description, Category, coalesce(sum(line_revenue), 0) AS total_revenue,
        coalesce(sum(Quantity), 0) AS total_qty, count(DISTINCT OrderID) AS n_orders,
        avg(CAST(Price AS DOUBLE)) AS avg_price, coalesce(sum(profit), 0) AS total_profit
    FROM clean WHERE Description IS NOT NULL AND Category IS NOT NULL GROUP BY 1, 2
)"""

PRODUCT_SUMMARY = "WITH" + _PRODUCTS + "\nSELECT * FROM products"

_CATEGORIES = _CLEAN + """,
categories AS (
    SELECT Category, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS qty
    FROM clean WHERE Category IS NOT NULL GROUP BY 1
)"""

CATEGORY_REVENUE = "WITH" + _CATEGORIES + "\nSELECT * FROM categories"

ORDER_TYPE_REVENUE = "WITH" + _CLEAN + """,
t AS (
    SELECT OrderType, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        count(DISTINCT OrderID) AS orders
    FROM clean WHERE OrderType IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN sum(revenue) OVER () = 0 THEN NULL
               ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM t"""

CATEGORY_MARGINS = "WITH" + _CATEGORIES + """
SELECT Category, revenue, profit, """ + _MARGIN.format(p="profit", r="revenue") + """ AS margin_pct,
    CAST(row_number() OVER (ORDER BY revenue DESC, Category) AS INTEGER) AS revenue_rank
FROM categories"""

PRODUCT_KPIS = "WITH" + _PRODUCTS + """
SELECT count(*) AS products, coalesce(sum(total_revenue), 0) AS revenue,
    coalesce(sum(total_profit), 0) AS profit, coalesce(sum(total_qty), 0) AS quantity
FROM products"""

CATEGORY_ITEM_ROLLUP = "WITH" + _PRODUCTS + """
SELECT 'item' AS level, Category, Description, total_revenue AS revenue, CAST(total_profit AS DOUBLE) AS colour
FROM products
UNION ALL
SELECT 'category', Category, NULL, sum(total_revenue),
    CASE WHEN sum(CAST(total_revenue AS DOUBLE)) = 0 THEN NULL
         ELSE sum(CAST(total_revenue AS DOUBLE) * CAST(total_profit AS DOUBLE)) / sum(CAST(total_revenue AS DOUBLE)) END
FROM products GROUP BY Category"""

_TOP_PRODUCTS = "WITH" + _PRODUCTS + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY {metric} DESC, Description, Category) AS INTEGER) AS rank,
        Description, Category, total_revenue, total_qty, total_profit
    FROM products) WHERE rank <= {k}"""


def _fill(template: str, **values) -> str:
    for key, value in values.items():
        template = template.replace("{" + key + "}", str(value))
    return template


TOP_PRODUCTS_BY_REVENUE = _fill(_TOP_PRODUCTS, metric="total_revenue", k=15)
TOP_PRODUCTS_BY_QUANTITY = _fill(_TOP_PRODUCTS, metric="total_qty", k=15)
TOP_PRODUCTS_BY_PROFIT = _fill(_TOP_PRODUCTS, metric="total_profit", k=10)

PRODUCT_LISTING = "WITH" + _PRODUCTS + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, Description, Category) AS INTEGER) AS position, *
FROM products"""

TOP_CATEGORY = "WITH" + _CATEGORIES + """,
best AS (SELECT * FROM categories ORDER BY revenue DESC, Category LIMIT 1)
SELECT coalesce(b.Category, 'N/A') AS Category, coalesce(b.revenue, 0) AS revenue,
    coalesce(CASE WHEN b.revenue = 0 THEN 0
         ELSE round_even(100.0 * CAST(b.profit AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 10, 0) / 10 END, 0) AS margin_pct
FROM (SELECT 1) one LEFT JOIN best b ON true"""

STAR_ITEMS = "WITH" + _PRODUCTS + """,
r AS (SELECT Description, total_revenue FROM products ORDER BY total_revenue DESC, Description, Category LIMIT 1),
q AS (SELECT Description FROM products ORDER BY total_qty DESC, Description, Category LIMIT 1)
SELECT coalesce(r.Description, 'N/A') AS top_revenue_item, coalesce(r.total_revenue, 0) AS top_revenue,
    coalesce(q.Description, 'N/A') AS top_quantity_item
FROM (SELECT 1) one LEFT JOIN r ON true LEFT JOIN q ON true"""

_DAILY = _CLEAN + """,
daily0 AS (
    SELECT date, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        coalesce(sum(Quantity), 0) AS quantity, count(DISTINCT OrderID) AS n_orders
    FROM clean GROUP BY date
),
daily AS (
    SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
        CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS trend,
        lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
        lag(revenue, 14) OVER w AS lag_14, lag(revenue, 28) OVER w AS lag_28,
        CASE WHEN count(revenue) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
             THEN avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_7,
        CASE WHEN count(revenue) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
             THEN avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS rolling_28
    FROM daily0 WINDOW w AS (ORDER BY date)
)"""

DAILY_TIMESERIES = "WITH" + _DAILY + "\nSELECT * FROM daily"

DAILY_KPIS = "WITH" + _DAILY + """
SELECT avg(CAST(revenue AS DOUBLE)) AS avg_daily_revenue, count(*) AS days FROM daily"""

WEEKDAY_SEASONALITY = "WITH" + _DAILY + """
SELECT day_of_week, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week + 1] AS day_name,
    avg(CAST(revenue AS DOUBLE)) AS avg_revenue, count(*) AS days
FROM daily GROUP BY day_of_week"""

MONTH_SEASONALITY = "WITH" + _DAILY + """
SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
    avg(CAST(revenue AS DOUBLE)) AS avg_revenue, count(*) AS days
FROM daily GROUP BY month"""

BEST_WORST_WEEKDAY = "WITH" + _DAILY + """,
m AS (SELECT day_of_week AS d, avg(CAST(revenue AS DOUBLE)) AS mean FROM daily GROUP BY 1),
names AS (SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'] AS n)
SELECT coalesce((SELECT n[d + 1] FROM m, names ORDER BY mean DESC, d LIMIT 1), 'N/A') AS best_day,
       coalesce((SELECT n[d + 1] FROM m, names ORDER BY mean ASC, d LIMIT 1), 'N/A') AS worst_day,
       coalesce((SELECT max(mean) FROM m), 0) AS best_mean"""

MOVING_AVERAGES = "WITH" + _DAILY + """
SELECT date, revenue,
    CASE WHEN count(revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
    CASE WHEN count(revenue) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
         THEN avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) END AS ma_28
FROM daily WINDOW w AS (ORDER BY date)"""

RECENT_HISTORY = "WITH" + _DAILY + """
SELECT date, revenue FROM daily ORDER BY date DESC LIMIT 90"""

_SPLIT = _DAILY + """,
complete AS (
    SELECT *, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS m FROM daily
    WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_28 IS NOT NULL
      AND rolling_7 IS NOT NULL AND rolling_28 IS NOT NULL
),
split AS (SELECT *, CASE WHEN pos <= floor(0.85 * m) THEN 'train' ELSE 'test' END AS split FROM complete)"""

FORECAST_SPLIT = "WITH" + _SPLIT + "\nSELECT date, trend, split FROM split"

NAIVE_FORECAST_ERRORS = "WITH" + _SPLIT + """,
t AS (SELECT CAST(revenue AS DOUBLE) AS y, greatest(CAST(lag_7 AS DOUBLE), 0) AS p FROM split WHERE split = 'test')
SELECT count(*) AS n_test, avg(abs(y - p)) AS mae, 100 * avg(abs((y - p) / (y + 1))) AS mape FROM t"""

FORECAST_CALENDAR = "WITH" + _DAILY + """,
l AS (SELECT max(date) AS last, count(*) AS n FROM daily),
s AS (SELECT CAST(step AS INTEGER) AS step, CAST(last + step * INTERVAL 1 DAY AS DATE) AS date, n
      FROM l, range(1, 31) t(step) WHERE last IS NOT NULL)
SELECT step, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
    ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(date)] AS day_name,
    CAST(month(date) AS INTEGER) AS month, CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CAST(n + step - 1 AS INTEGER) AS trend
FROM s"""

_RFM = _CLEAN + """,
snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM clean),
metrics AS (
    SELECT OrderID, date_sub('day', max(InvoiceDate), (SELECT s FROM snap)) AS Recency,
        count(Description) AS Frequency, coalesce(sum(line_revenue), 0) AS Monetary, max(InvoiceDate) AS OrderDate
    FROM clean WHERE OrderID IS NOT NULL GROUP BY OrderID
),
edges AS (SELECT quantile_cont(CAST(Recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS e FROM metrics),
ranked AS (
    SELECT m.*, row_number() OVER (ORDER BY Frequency, OrderID) AS rf, row_number() OVER (ORDER BY Monetary, OrderID) AS rm,
        count(*) OVER () AS n,
        (SELECT list_filter(list_transform(e, lambda x: round(x, 6)), lambda x: x < m.Recency) FROM edges) AS below
    FROM metrics m
),
scored AS (
    SELECT OrderID, Recency, Frequency, Monetary, OrderDate,
        CAST(5 - len(below) AS INTEGER) AS R_Score,
        CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rf - 1) / (n - 1))) END AS INTEGER) AS F_Score,
        CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rm - 1) / (n - 1))) END AS INTEGER) AS M_Score
    FROM ranked
),
rfm AS (
    SELECT *, R_Score + F_Score + M_Score AS RFM_Total,
        CASE WHEN R_Score + F_Score + M_Score >= 12 THEN 'High Value'
             WHEN R_Score + F_Score + M_Score >= 9 THEN 'Good Value'
             WHEN R_Score + F_Score + M_Score >= 6 THEN 'Average'
             WHEN R_Score <= 2 THEN 'Lapsed' ELSE 'Low Value' END AS Segment
    FROM scored
)"""

RFM_SCORES = "WITH" + _RFM + "\nSELECT * FROM rfm"

RFM_KPIS = "WITH" + _RFM + """
SELECT count(*) AS orders, avg(CAST(Monetary AS DOUBLE)) AS avg_value, avg(CAST(Frequency AS DOUBLE)) AS avg_lines,
    avg(CAST(Recency AS DOUBLE)) AS avg_recency FROM rfm"""

SEGMENT_COUNTS = "WITH" + _RFM + "\nSELECT Segment, count(*) AS orders FROM rfm GROUP BY Segment"

SEGMENT_SUMMARY = "WITH" + _RFM + """,
s AS (
    SELECT Segment, count(*) AS orders, avg(CAST(Monetary AS DOUBLE)) AS avg_value, sum(Monetary) AS revenue,
        avg(CAST(Frequency AS DOUBLE)) AS avg_lines, avg(CAST(Recency AS DOUBLE)) AS avg_recency
    FROM rfm GROUP BY Segment
)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, Segment) AS INTEGER) AS revenue_rank FROM s"""

SEGMENT_REVENUE_SHARE = "WITH" + _RFM + """,
s AS (SELECT Segment, sum(Monetary) AS revenue FROM rfm GROUP BY Segment)
SELECT Segment, revenue, CASE WHEN sum(revenue) OVER () = 0 THEN NULL
    ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share FROM s"""

_HISTOGRAM = "WITH" + _RFM + """,
b AS (SELECT min(CAST({x} AS DOUBLE)) AS lo, max(CAST({x} AS DOUBLE)) AS hi FROM rfm),
binned AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1
                ELSE least(CAST(floor((CAST({x} AS DOUBLE) - b.lo) / ((b.hi - b.lo) / {bins})) AS INTEGER) + 1, {bins}) END AS bin
    FROM rfm, b
),
c AS (SELECT bin, count(*) AS orders FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / {bins}) AS lower,
    b.lo + g.bin * ((b.hi - b.lo) / {bins}) AS upper, coalesce(c.orders, 0) AS orders
FROM range(1, {bins} + 1) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""

RFM_TOTAL_HISTOGRAM = _fill(_HISTOGRAM, x="RFM_Total", bins=13)
RECENCY_HISTOGRAM = _fill(_HISTOGRAM, x="Recency", bins=50)

FORMATTED_MONTHLY_REPORT = "WITH" + _CLEAN + """,
m AS (
    SELECT strftime(date, '%Y-%m') AS month, coalesce(sum(line_revenue), 0) AS revenue,
        coalesce(sum(profit), 0) AS profit, count(DISTINCT OrderID) AS orders,
        coalesce(sum(Quantity), 0) AS items_sold
    FROM clean GROUP BY 1
),
f AS (SELECT *, """ + _MARGIN.format(p="profit", r="revenue") + """ AS margin_pct FROM m)
SELECT month AS Month,
    '£' || format('{:,}', CAST(round_even(revenue, 0) AS BIGINT)) AS Revenue,
    '£' || format('{:,}', CAST(round_even(profit, 0) AS BIGINT)) AS Profit,
    CASE WHEN margin_pct IS NULL THEN 'N/A' ELSE printf('%.1f', margin_pct) || '%' END AS Margin,
    format('{:,}', orders) AS Orders, format('{:,}', items_sold) AS Items
FROM f"""

_SENTIMENT = _PRODUCTS + r""",
names AS (SELECT DISTINCT Description FROM products),
toks AS (
    SELECT Description, t.pos, t.token FROM names,
        LATERAL (SELECT generate_subscripts(a, 1) AS pos, unnest(a) AS token
                 FROM (SELECT regexp_extract_all(lower(Description), '[\pL\pN'']+') AS a)) t
),
flagged AS (
    SELECT *, coalesce(
        list_has_any([lag(token, 1) OVER w, lag(token, 2) OVER w, lag(token, 3) OVER w], ['not', 'no', 'never'])
        OR coalesce(suffix(lag(token, 1) OVER w, 'n''t'), false)
        OR coalesce(suffix(lag(token, 2) OVER w, 'n''t'), false)
        OR coalesce(suffix(lag(token, 3) OVER w, 'n''t'), false), false) AS negated
    FROM toks WINDOW w AS (PARTITION BY Description ORDER BY pos)
),
sums AS (
    SELECT f.Description, sum(l.valence * CASE WHEN negated THEN -0.74 ELSE 1 END) AS s
    FROM flagged f JOIN sentiment_lexicon l ON l.token = f.token GROUP BY 1
),
scored AS (
    SELECT p.*, round(coalesce(s / sqrt(s * s + 15), 0), 4) AS SentimentScore
    FROM products p LEFT JOIN sums USING (Description)
),
product_sentiment AS (
    SELECT Description, Category, total_revenue, total_qty AS total_sold, n_orders, avg_price, total_profit,
        CASE WHEN trim(Description) = '' THEN 'Neutral'
             WHEN SentimentScore >= 0.05 THEN 'Positive' WHEN SentimentScore <= -0.05 THEN 'Negative'
             ELSE 'Neutral' END AS Sentiment,
        SentimentScore
    FROM scored
)"""

PRODUCT_SENTIMENT = "WITH" + _SENTIMENT + "\nSELECT * FROM product_sentiment"

TOP_POSITIVE_ITEMS = "WITH" + _SENTIMENT + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, Description, Category) AS INTEGER) AS rank,
        Description, Category, total_revenue, SentimentScore
    FROM product_sentiment WHERE Sentiment = 'Positive') WHERE rank <= 10"""

SENTIMENT_LABEL_COUNTS = "WITH" + _SENTIMENT + """
SELECT Sentiment, count(*) AS products FROM product_sentiment GROUP BY Sentiment"""

_CANCEL_FEATURES = _PARSED + """,
p AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
cats AS (SELECT list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS c FROM p),
features AS (
    SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
        CAST(month(ts) AS INTEGER) AS month, CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        CAST(CASE WHEN order_type = 'Delivery' THEN 1 ELSE 0 END AS INTEGER) AS OrderType_enc,
        coalesce(quantity, 0) AS Quantity, coalesce(CAST(price_per_item AS DOUBLE), 0) AS price,
        list_transform(cats.c, lambda v: CAST(CASE WHEN category = v THEN 1 ELSE 0 END AS INTEGER)) AS cat_onehot,
        CAST(CASE WHEN cancelled = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS is_cancelled
    FROM p, cats
)"""

CANCELLATION_FEATURES = "WITH" + _CANCEL_FEATURES + "\nSELECT * FROM features"

_QUOTAS = _CANCEL_FEATURES + """,
classes AS (SELECT is_cancelled, count(*) AS n_k FROM features GROUP BY 1),
tot AS (SELECT sum(n_k) AS n, ceil(round(0.2 * sum(n_k), 9)) AS total FROM classes),
shares AS (SELECT c.is_cancelled, c.n_k, t.total * c.n_k / t.n AS share, floor(t.total * c.n_k / t.n) AS fl, t.total
           FROM classes c, tot t),
ranked AS (SELECT *, row_number() OVER (ORDER BY share - fl DESC, is_cancelled) AS r,
                  total - sum(fl) OVER () AS left_over FROM shares),
quota AS (SELECT is_cancelled, n_k, CAST(fl + CASE WHEN r <= left_over THEN 1 ELSE 0 END AS BIGINT) AS test_rows FROM ranked)"""

CANCELLATION_HOLDOUT_SPLIT = "WITH" + _QUOTAS + """
SELECT * FROM (
    SELECT is_cancelled, 'train' AS split, n_k - test_rows AS rows FROM quota
    UNION ALL SELECT is_cancelled, 'test', test_rows FROM quota) WHERE rows > 0"""

CANCELLATION_CLASS_WEIGHTS = "WITH" + _QUOTAS + """,
train AS (SELECT is_cancelled, n_k - test_rows AS rows FROM quota WHERE n_k - test_rows > 0)
SELECT is_cancelled, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM train"""

QUANTITY_CANCELLATION_AUC = "WITH" + _CANCEL_FEATURES + """,
g AS (SELECT Quantity AS q, sum(is_cancelled) AS pos, sum(1 - is_cancelled) AS neg FROM features GROUP BY 1),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY q ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, sum(pos * (neg_below + 0.5 * neg)) AS u FROM c)
SELECT CASE WHEN P = 0 OR N = 0 THEN 0.5 ELSE u / (P * N) END AS auc, P AS positives, N AS negatives FROM t"""

RFM_CLUSTER_FEATURES = "WITH" + _RFM + """,
raw AS (SELECT OrderID, CAST(Recency AS DOUBLE) AS r, ln(1 + Frequency) AS f, ln(1 + CAST(Monetary AS DOUBLE)) AS m FROM rfm),
s AS (SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf, avg(m) AS mm, stddev_pop(m) AS sm FROM raw)
SELECT OrderID,
    (r - mr) / CASE WHEN sr = 0 OR sr IS NULL THEN 1 ELSE sr END AS recency_z,
    (f - mf) / CASE WHEN sf = 0 OR sf IS NULL THEN 1 ELSE sf END AS frequency_z,
    (m - mm) / CASE WHEN sm = 0 OR sm IS NULL THEN 1 ELSE sm END AS monetary_z
FROM raw, s"""

# Requests: brute force over clean lines, the plain statement of the filters.
_REQUESTS = _CLEAN + """,
req AS (
    SELECT request_id, any_value(start_date) AS start_date, any_value(end_date) AS end_date,
        any_value(CASE WHEN len(order_types) > 0 THEN order_types END) AS order_types,
        any_value(CASE WHEN len(categories) > 0 THEN categories END) AS categories,
        any_value(coalesce(horizon_days, 30)) AS horizon
    FROM report_requests GROUP BY request_id
),
sel AS (
    SELECT r.request_id, c.* FROM req r JOIN clean c
      ON (r.start_date IS NULL OR c.date >= r.start_date) AND (r.end_date IS NULL OR c.date <= r.end_date)
     AND (r.order_types IS NULL OR coalesce(list_contains(r.order_types, c.OrderType), false))
     AND (r.categories IS NULL OR coalesce(list_contains(r.categories, c.Category), false))
)"""

REQUEST_SALES_KPIS = "WITH" + _REQUESTS + """,
k AS (
    SELECT r.request_id, count(s.request_id) AS lines, coalesce(sum(s.line_revenue), 0) AS revenue,
        coalesce(sum(s.profit), 0) AS profit, count(DISTINCT s.OrderID) AS orders,
        coalesce(sum(s.Quantity), 0) AS items_sold
    FROM req r LEFT JOIN sel s ON s.request_id = r.request_id GROUP BY r.request_id
)
SELECT request_id, lines, revenue, profit, orders,
    CASE WHEN orders > 0 THEN CAST(revenue AS DOUBLE) / orders ELSE 0 END AS revenue_per_order,
    CASE WHEN revenue <= 0 THEN 0 ELSE 100.0 * CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
    items_sold
FROM k"""

REQUEST_DAILY_TREND = "WITH" + _REQUESTS + """
SELECT request_id, date, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
    count(DISTINCT OrderID) AS n_orders
FROM sel GROUP BY 1, 2"""

REQUEST_MONTHLY_SUMMARY = "WITH" + _REQUESTS + """,
m AS (
    SELECT request_id, strftime(date, '%Y-%m') AS month, coalesce(sum(line_revenue), 0) AS revenue,
        coalesce(sum(profit), 0) AS profit, coalesce(sum(cost), 0) AS cost,
        count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS items_sold
    FROM sel GROUP BY 1, 2
)
SELECT request_id, month, revenue, profit, cost, """ + _MARGIN.format(p="profit", r="revenue") + """ AS margin_pct,
    orders, items_sold FROM m"""

REQUEST_TOP_ITEMS = "WITH" + _REQUESTS + """,
i AS (
    SELECT request_id, Description, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS quantity
    FROM sel WHERE Description IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, Description) AS INTEGER) AS rank,
        Description, revenue, profit, orders, quantity FROM i) WHERE rank <= 10"""

REQUEST_HEATMAP = "WITH" + _REQUESTS + """,
d AS (SELECT DISTINCT request_id, day_of_week FROM sel),
h AS (SELECT DISTINCT request_id, hour FROM sel),
c AS (SELECT request_id, day_of_week, hour, sum(line_revenue) AS revenue FROM sel GROUP BY 1, 2, 3)
SELECT d.request_id, d.day_of_week, h.hour, coalesce(c.revenue, 0) AS revenue
FROM d JOIN h ON h.request_id = d.request_id
LEFT JOIN c ON c.request_id = d.request_id AND c.day_of_week = d.day_of_week AND c.hour = h.hour"""

REQUEST_CATEGORY_REVENUE = "WITH" + _REQUESTS + """
SELECT request_id, Category, coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
    count(DISTINCT OrderID) AS orders, coalesce(sum(Quantity), 0) AS qty
FROM sel WHERE Category IS NOT NULL GROUP BY 1, 2"""

REQUEST_ORDER_TYPE_SHARE = "WITH" + _REQUESTS + """,
t AS (SELECT request_id, OrderType, coalesce(sum(line_revenue), 0) AS revenue FROM sel WHERE OrderType IS NOT NULL GROUP BY 1, 2)
SELECT request_id, OrderType, revenue,
    CASE WHEN sum(revenue) OVER (PARTITION BY request_id) = 0 THEN NULL
         ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY request_id) AS DOUBLE) END AS share
FROM t"""

REQUEST_PRODUCT_KPIS = "WITH" + _PRODUCTS.replace("WHERE cancelled = 'No' AND ts IS NOT NULL", "WHERE cancelled = 'No' AND ts IS NOT NULL") + """,
req AS (
    SELECT request_id, any_value(CASE WHEN len(categories) > 0 THEN categories END) AS categories
    FROM report_requests GROUP BY request_id
)
SELECT r.request_id, count(p.Category) AS products, coalesce(sum(p.total_revenue), 0) AS revenue,
    coalesce(sum(p.total_profit), 0) AS profit, coalesce(sum(p.total_qty), 0) AS quantity
FROM req r LEFT JOIN products p ON r.categories IS NULL OR list_contains(r.categories, p.Category)
GROUP BY r.request_id"""

RECURSIVE_MEAN_FORECAST = "WITH RECURSIVE" + _DAILY + """,
tail AS (
    SELECT list(CAST(revenue AS DOUBLE) ORDER BY date) AS v, max(date) AS last
    FROM (SELECT date, revenue FROM daily ORDER BY date DESC LIMIT 7)
),
r(step, v, pred) AS (
    SELECT 0, v, CAST(NULL AS DOUBLE) FROM tail WHERE last IS NOT NULL
    UNION ALL
    SELECT step + 1, list_append(v, greatest(list_avg(v[-7:]), 0)), greatest(list_avg(v[-7:]), 0)
    FROM r WHERE step < 30
)
SELECT CAST(step AS INTEGER) AS step, CAST(last + step * INTERVAL 1 DAY AS DATE) AS date,
    ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(last + step * INTERVAL 1 DAY)] AS day_name,
    pred AS revenue
FROM r, tail WHERE step > 0"""

# The streams end with exactly the batch results.
STREAM_CLEAN_TRANSACTIONS = CLEAN_TRANSACTIONS
STREAM_DAILY_REVENUE = DAILY_SALES

BUILD_ANALYTICS_STORE = "WITH" + _RFM + """,
prod AS (SELECT DISTINCT Description, Category FROM clean WHERE Description IS NOT NULL AND Category IS NOT NULL)
SELECT 'transactions' AS name, 'table' AS kind, (SELECT count(*) FROM clean) AS rows
UNION ALL SELECT 'rfm', 'table', (SELECT count(*) FROM rfm)
UNION ALL SELECT 'daily_timeseries', 'table', (SELECT count(DISTINCT date) FROM clean)
UNION ALL SELECT 'products', 'table', (SELECT count(*) FROM prod)
UNION ALL SELECT 'category_revenue', 'table', (SELECT count(DISTINCT Category) FROM clean)
UNION ALL SELECT 'ordertype_revenue', 'table', (SELECT count(DISTINCT OrderType) FROM clean)
UNION ALL SELECT 'product_sentiment', 'table', (SELECT count(*) FROM prod)
UNION ALL SELECT 'forecast_model', 'model', NULL
UNION ALL SELECT 'clustering_model', 'model', NULL
UNION ALL SELECT 'cancellation_model', 'model', NULL"""
