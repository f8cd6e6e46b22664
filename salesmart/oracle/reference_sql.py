"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Every statement reads the delivered tables registered as views under their names
(`order_lines`, `csv_exports`, `sheet_cells`) and rebuilds what it needs from them with
plain row-at-a-time SQL: window functions for surrogate keys, joins for key lookups. It is
deliberately independent of the Spark code it checks. Ratios are rounded half away from zero
with integer arithmetic so that exact halves agree with the Spark results.
"""

from __future__ import annotations

WS = "(' ' || chr(9) || chr(13) || chr(10))"


def _trim(c: str) -> str:
    return f"trim({c}, {WS})"


def round_div(num: str, den: str, scale: int, out: str) -> str:
    """num / den rounded half away from zero to `scale` places, null when den is 0."""
    guard = 10 ** (scale + 1)
    n = f"CAST(({num}) * 100000000 AS HUGEINT)"
    d = f"CAST(({den}) * 100000000 AS HUGEINT)"
    q = f"(({n} * {guard}) // {d})"
    r = f"(({q} + CASE WHEN {q} < 0 THEN -5 ELSE 5 END) // 10)"
    unit = f"CAST('{10 ** -scale:.{scale}f}' AS DECIMAL(18,{scale}))" if scale else "1"
    return f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE CAST(CAST({r} AS DECIMAL(38,0)) * {unit} AS {out}) END"


def pct(part: str, whole: str) -> str:
    return round_div(f"({part}) * 100", whole, 2, "DECIMAL(18,2)")


def _date(c: str) -> str:
    t = _trim(c)
    iso = f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND CAST(substr({t}, 1, 4) AS INT) >= 1 THEN TRY_CAST({t} AS DATE) END"
    y = f"regexp_extract({t}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 3)"
    m = f"regexp_extract({t}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 1)"
    d = f"regexp_extract({t}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 2)"
    us = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND CAST({y} AS INT) >= 1 "
          f"THEN TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END")
    return f"coalesce({iso}, {us})"


def _num(c: str, typ: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS {typ}) END"


_T_ROWID = f"CASE WHEN regexp_full_match({_trim('RowID')}, '[0-9]+') THEN TRY_CAST({_trim('RowID')} AS BIGINT) END"
_T_QTY = f"CASE WHEN regexp_full_match({_trim('Quantity')}, '[+-]?[0-9]+') THEN TRY_CAST({_trim('Quantity')} AS INTEGER) END"

_NULLS_FIRST = lambda cols: ", ".join(f"{c} ASC NULLS FIRST" for c in cols)

CUSTOMER = ["CustomerID", "CustomerName", "Segment"]
PRODUCT = ["ProductID", "ProductName", "Category", "SubCategory"]
LOCATION = ["Country", "City", "State", "PostalCode", "Region"]
SHIPMODE = ["ShipMode"]


def _dim(name: str, key: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    return (f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY {_NULLS_FIRST(attrs)}) AS INTEGER) AS {key}, {cols} "
            f"FROM (SELECT DISTINCT {cols} FROM clean))")


def _eq(attrs: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{a} IS NOT DISTINCT FROM {right}.{a}" for a in attrs)


PREFIX = f"""
WITH staging AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY RowID ORDER BY extracted_at DESC, source_file DESC) AS rn
    FROM order_lines) WHERE rn = 1
),
typed AS (
  SELECT *, {_T_ROWID} AS t_RowID, {_date('OrderDate')} AS t_OrderDate, {_date('ShipDate')} AS t_ShipDate,
         {_num('Sales', 'DECIMAL(12,4)')} AS t_Sales, {_T_QTY} AS t_Quantity,
         {_num('Discount', 'DECIMAL(5,4)')} AS t_Discount, {_num('Profit', 'DECIMAL(12,4)')} AS t_Profit
  FROM staging
),
clean AS (
  SELECT t_RowID AS RowID, OrderID, t_OrderDate AS OrderDate, t_ShipDate AS ShipDate, ShipMode,
         CustomerID, CustomerName, Segment, Country, City, State, {_trim('PostalCode')} AS PostalCode, Region,
         ProductID, Category, SubCategory, ProductName,
         t_Sales AS Sales, t_Quantity AS Quantity, t_Discount AS Discount, t_Profit AS Profit
  FROM typed
  WHERE t_RowID IS NOT NULL AND t_OrderDate IS NOT NULL AND t_ShipDate IS NOT NULL AND t_Sales IS NOT NULL
    AND t_Quantity IS NOT NULL AND t_Discount IS NOT NULL AND t_Profit IS NOT NULL
),
{_dim('dim_customer', 'CustomerKey', CUSTOMER)},
{_dim('dim_product', 'ProductKey', PRODUCT)},
{_dim('dim_location', 'LocationKey', LOCATION)},
{_dim('dim_ship_mode', 'ShipModeKey', SHIPMODE)},
lines AS (
  SELECT CAST(row_number() OVER (ORDER BY c.RowID) AS BIGINT) AS SalesKey, c.*,
         CAST(year(c.OrderDate) * 10000 + month(c.OrderDate) * 100 + day(c.OrderDate) AS INTEGER) AS OrderDateKey,
         CAST(year(c.ShipDate) * 10000 + month(c.ShipDate) * 100 + day(c.ShipDate) AS INTEGER) AS ShipDateKey,
         dc.CustomerKey, dp.ProductKey, dl.LocationKey, ds.ShipModeKey,
         CAST(year(c.OrderDate) AS SMALLINT) AS YearNumber, CAST(month(c.OrderDate) AS TINYINT) AS MonthNumber
  FROM clean c
  JOIN dim_customer dc ON {_eq(CUSTOMER, 'c', 'dc')}
  JOIN dim_product dp ON {_eq(PRODUCT, 'c', 'dp')}
  JOIN dim_location dl ON {_eq(LOCATION, 'c', 'dl')}
  JOIN dim_ship_mode ds ON {_eq(SHIPMODE, 'c', 'ds')}
),
bounds AS (
  SELECT least(min(OrderDate), min(ShipDate)) AS MinDate, greatest(max(OrderDate), max(ShipDate)) AS MaxDate FROM clean
),
calendar AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, CAST(d AS DATE) AS FullDate,
         CAST(day(d) AS TINYINT) AS DayNumber, strftime(d, '%A') AS DayName, CAST(month(d) AS TINYINT) AS MonthNumber,
         strftime(d, '%B') AS MonthName, CAST(quarter(d) AS TINYINT) AS QuarterNumber, CAST(year(d) AS SMALLINT) AS YearNumber,
         CAST(weekofyear(d) AS TINYINT) AS WeekNumber, isodow(d) >= 6 AS IsWeekend
  FROM bounds, range(MinDate, MaxDate + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE MinDate IS NOT NULL
)
"""

MONEY = "DECIMAL(22,4)"


def q(body: str) -> str:
    return PREFIX + body


def _top(group: list[str], measure: str, expr: str, n: int = 10, desc: bool = True, where: str = "",
         extra: str = "", having: str = "") -> str:
    g = ", ".join(group)
    direction = "DESC" if desc else "ASC"
    return q(f"""SELECT {g}, {extra}CAST(sum({expr}) AS {MONEY}) AS {measure} FROM lines {where}
GROUP BY {g} {having} ORDER BY {measure} {direction}, {_NULLS_FIRST(group)} LIMIT {n}""")


CURRENT_STAGING_SQL = q("SELECT * FROM staging")
CLEAN_ROWS_SQL = q("SELECT * FROM clean")
REJECTED_ROWS_SQL = q("""SELECT RowID, OrderID, concat_ws(', ',
  CASE WHEN t_RowID IS NULL THEN 'RowID' END, CASE WHEN t_OrderDate IS NULL THEN 'OrderDate' END,
  CASE WHEN t_ShipDate IS NULL THEN 'ShipDate' END, CASE WHEN t_Sales IS NULL THEN 'Sales' END,
  CASE WHEN t_Quantity IS NULL THEN 'Quantity' END, CASE WHEN t_Discount IS NULL THEN 'Discount' END,
  CASE WHEN t_Profit IS NULL THEN 'Profit' END) AS Reasons
FROM typed WHERE t_RowID IS NULL OR t_OrderDate IS NULL OR t_ShipDate IS NULL OR t_Sales IS NULL
  OR t_Quantity IS NULL OR t_Discount IS NULL OR t_Profit IS NULL""")
STAGING_GATE_SQL = q("""SELECT CAST(count(*) AS BIGINT) AS TotalStaged,
  CAST(count(*) FILTER (WHERE t_RowID IS NULL OR t_OrderDate IS NULL OR t_ShipDate IS NULL OR t_Sales IS NULL
    OR t_Quantity IS NULL OR t_Discount IS NULL OR t_Profit IS NULL) AS BIGINT) AS BadRows,
  CASE WHEN count(*) FILTER (WHERE t_RowID IS NULL OR t_OrderDate IS NULL OR t_ShipDate IS NULL OR t_Sales IS NULL
    OR t_Quantity IS NULL OR t_Discount IS NULL OR t_Profit IS NULL) > 0 THEN 'WARNING' ELSE 'PASS' END AS Status
FROM typed""")
RULE_WARNINGS_SQL = q("""SELECT 'Non-positive Quantity' AS Rule, CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS Rows FROM clean
UNION ALL SELECT 'Discount outside [0,1]', CAST(count(*) FILTER (WHERE Discount < 0 OR Discount > 1) AS BIGINT) FROM clean""")
SURROGATE_KEYS_SQL = q("SELECT RowID AS SourceRowID, SalesKey FROM lines")
DIM_CUSTOMER_SQL = q("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = q("SELECT * FROM dim_product")
DIM_LOCATION_SQL = q("SELECT * FROM dim_location")
DIM_SHIP_MODE_SQL = q("SELECT * FROM dim_ship_mode")
DATE_BOUNDS_SQL = q("SELECT * FROM bounds")
DIM_DATE_SQL = q("SELECT * FROM calendar")
FACT_SALES_SQL = q("""SELECT SalesKey, RowID AS SourceRowID, OrderID, OrderDateKey, ShipDateKey, CustomerKey, ProductKey,
  LocationKey, ShipModeKey, Quantity, Sales, Discount, Profit FROM lines""")

TOTAL_SALES_SQL = q(f"SELECT CAST(sum(Sales) AS {MONEY}) AS Total_Sales FROM lines")
TOTAL_PROFIT_SQL = q(f"SELECT CAST(sum(Profit) AS {MONEY}) AS Total_Profit FROM lines")
TOTAL_QUANTITY_SQL = q("SELECT CAST(sum(Quantity) AS BIGINT) AS Total_Quantity FROM lines")
AVERAGE_DISCOUNT_SQL = q(f"SELECT {round_div('sum(Discount)', 'count(*)', 6, 'DECIMAL(9,6)')} AS Average_Discount FROM lines")
HEADLINE_KPIS_SQL = q(f"""SELECT CAST(count(DISTINCT OrderID) AS BIGINT) AS Total_Orders, CAST(sum(Sales) AS {MONEY}) AS Total_Sales,
  CAST(sum(Profit) AS {MONEY}) AS Total_Profit, {pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct FROM lines""")
SALES_BY_YEAR_SQL = q(f"""SELECT YearNumber, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit,
  CAST(sum(Quantity) AS BIGINT) AS Total_Quantity FROM lines GROUP BY YearNumber ORDER BY YearNumber""")
MONTHLY_TREND_SQL = q(f"""SELECT YearNumber, MonthNumber, monthname(make_date(2000, MonthNumber, 1)) AS MonthName,
  CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit
FROM lines GROUP BY YearNumber, MonthNumber ORDER BY YearNumber, MonthNumber""")
SALES_BY_QUARTER_SQL = q(f"""SELECT YearNumber, CAST(quarter(OrderDate) AS TINYINT) AS QuarterNumber,
  CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit
FROM lines GROUP BY ALL ORDER BY 1, 2""")
_YEARLY = f"yearly AS (SELECT YearNumber, CAST(sum(Sales) AS {MONEY}) AS Total_Sales FROM lines GROUP BY YearNumber)"
YOY_GROWTH_SQL = q(f""", {_YEARLY}, y AS (SELECT YearNumber, Total_Sales, lag(Total_Sales) OVER (ORDER BY YearNumber) AS Prior_Year_Sales FROM yearly)
SELECT YearNumber, Total_Sales, Prior_Year_Sales, {pct('Total_Sales - Prior_Year_Sales', 'Prior_Year_Sales')} AS YoY_Growth_Pct
FROM y ORDER BY YearNumber""")
AVG_ORDER_VALUE_SQL = q(f"""SELECT YearNumber, {round_div('sum(Sales)', 'count(DISTINCT OrderID)', 2, 'DECIMAL(18,2)')} AS Avg_Order_Value
FROM lines GROUP BY YearNumber ORDER BY YearNumber""")

_PG = ["ProductName", "Category", "SubCategory"]
_CG = ["CustomerName", "Segment"]
TOP_PRODUCTS_BY_SALES_SQL = _top(_PG, "Total_Sales", "Sales")
TOP_PRODUCTS_BY_PROFIT_SQL = _top(_PG, "Total_Profit", "Profit")
LOSS_MAKING_PRODUCTS_SQL = _top(_PG, "Total_Profit", "Profit", desc=False,
                                extra=f"CAST(sum(Sales) AS {MONEY}) AS Total_Sales, ", having="HAVING sum(Profit) < 0")
TOP_CUSTOMERS_BY_SALES_SQL = _top(_CG, "Total_Sales", "Sales")
TOP_CUSTOMERS_BY_PROFIT_SQL = _top(_CG, "Total_Profit", "Profit")
TOP_CITIES_SQL = _top(["City", "State"], "Total_Sales", "Sales")
CATEGORY_PERFORMANCE_SQL = q(f"""SELECT Category, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit,
  {pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct FROM lines GROUP BY Category ORDER BY Total_Sales DESC""")
SUBCATEGORY_PROFIT_SQL = q(f"""SELECT Category, SubCategory, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit
FROM lines GROUP BY Category, SubCategory ORDER BY Total_Profit""")


def _orders_by(attr: str) -> str:
    return q(f"""SELECT {attr}, CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders, CAST(sum(Sales) AS {MONEY}) AS Total_Sales,
  CAST(sum(Profit) AS {MONEY}) AS Total_Profit FROM lines GROUP BY {attr} ORDER BY Total_Sales DESC""")


SEGMENT_PERFORMANCE_SQL = _orders_by("Segment")
SHIP_MODE_PERFORMANCE_SQL = _orders_by("ShipMode")
STATE_PERFORMANCE_SQL = q(f"""SELECT State, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit
FROM lines GROUP BY State ORDER BY Total_Sales DESC""")
SHIPPING_DURATION_SQL = q(f"""SELECT ShipMode, {round_div('sum(ShipDate - OrderDate)', 'count(*)', 6, 'DECIMAL(18,6)')} AS Avg_Shipping_Days
FROM lines GROUP BY ShipMode ORDER BY Avg_Shipping_Days""")


def _above_member_mean(member: list[str], group: list[str]) -> str:
    m, g = ", ".join(member), ", ".join(group)
    return q(f""", members AS (SELECT {m}, sum(Sales) AS S FROM lines GROUP BY {m}),
t AS (SELECT sum(S) AS T, count(*) AS M FROM members)
SELECT {g}, CAST(sum(Sales) AS {MONEY}) AS Total_Sales FROM lines GROUP BY {g}
HAVING sum(Sales) * (SELECT M FROM t) > (SELECT T FROM t) ORDER BY Total_Sales DESC""")


HIGH_VALUE_CUSTOMERS_SQL = q(f""", members AS (SELECT CustomerID, CustomerName, Segment, sum(Sales) AS S, sum(Profit) AS P
  FROM lines GROUP BY CustomerID, CustomerName, Segment),
t AS (SELECT sum(S) AS T, count(*) AS M FROM members)
SELECT CustomerID, CustomerName, Segment, CAST(S AS {MONEY}) AS Total_Sales, CAST(P AS {MONEY}) AS Total_Profit,
  {round_div('T', 'M', 6, 'DECIMAL(18,6)')} AS Avg_Customer_Sales
FROM members, t WHERE S * M > T ORDER BY Total_Sales DESC""")
PRODUCT_PROFIT_RANKING_SQL = q(f""", members AS (SELECT ProductID, ProductName, Category, SubCategory, sum(Sales) AS S, sum(Profit) AS P
  FROM lines GROUP BY ProductID, ProductName, Category, SubCategory),
r AS (SELECT *, rank() OVER (PARTITION BY Category ORDER BY P DESC) AS rk FROM members)
SELECT Category, SubCategory, ProductName, ProductID, CAST(S AS {MONEY}) AS Total_Sales, CAST(P AS {MONEY}) AS Total_Profit,
  CASE WHEN P < 0 THEN 'Loss' WHEN P < 50 THEN 'Low Profit' ELSE 'High Profit' END AS Profit_Classification,
  CAST(rk AS INTEGER) AS Profit_Rank_In_Category
FROM r WHERE rk <= 3 ORDER BY Category NULLS FIRST, rk""")
PRODUCTS_ABOVE_AVG_SALES_SQL = _above_member_mean(PRODUCT, ["ProductName", "Category"])
CUSTOMERS_ABOVE_AVG_SALES_SQL = _above_member_mean(CUSTOMER, ["CustomerName", "Segment"])
PRODUCTS_BELOW_AVG_PROFIT_SQL = q(f""", t AS (SELECT sum(Profit) AS T, count(*) AS M FROM lines)
SELECT ProductName, Category, SubCategory, CAST(sum(Profit) AS {MONEY}) AS Total_Profit FROM lines
GROUP BY ProductName, Category, SubCategory HAVING sum(Profit) * (SELECT M FROM t) < (SELECT T FROM t)
ORDER BY Total_Profit""")
_BAND = """CASE WHEN Discount = 0 THEN 'No Discount' WHEN Discount > 0 AND Discount <= 0.2 THEN 'Low Discount (0-20%)'
  WHEN Discount > 0.2 AND Discount <= 0.4 THEN 'Medium Discount (20-40%)' ELSE 'High Discount (>40%)' END"""
DISCOUNT_BANDS_SQL = q(f"""SELECT {_BAND} AS Discount_Band, CAST(count(*) AS BIGINT) AS Line_Items,
  CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit,
  {round_div('sum(Profit)', 'count(*)', 2, 'DECIMAL(18,2)')} AS Avg_Profit_Per_Line
FROM lines GROUP BY 1 ORDER BY Total_Profit DESC""")
CATEGORY_PROFIT_MIX_SQL = q("""SELECT Category, CAST(count(*) FILTER (WHERE Profit < 0) AS BIGINT) AS Loss_Making_Lines,
  CAST(count(*) FILTER (WHERE Profit >= 0 AND Profit < 20) AS BIGINT) AS Low_Profit_Lines,
  CAST(count(*) FILTER (WHERE Profit >= 20) AS BIGINT) AS High_Profit_Lines, CAST(count(*) AS BIGINT) AS Total_Lines
FROM lines GROUP BY Category ORDER BY Loss_Making_Lines DESC""")

_VIEW = f"""view AS (SELECT YearNumber AS SalesYear, MonthNumber AS SalesMonth, monthname(make_date(2000, MonthNumber, 1)) AS SalesMonthName,
  CAST(quarter(make_date(2000, MonthNumber, 1)) AS TINYINT) AS SalesQuarter, Category, SubCategory,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
  CAST(sum(Sales) AS {MONEY}) AS TotalSales, {round_div('sum(Discount * Sales)', 'sum(Sales)', 6, 'DECIMAL(18,6)')} AS WeightedAvgDiscount,
  CAST(sum(Profit) AS {MONEY}) AS TotalProfit, {pct('sum(Profit)', 'sum(Sales)')} AS ProfitMarginPct
FROM lines GROUP BY YearNumber, MonthNumber, Category, SubCategory)"""
SALES_PERFORMANCE_SQL = q(f", {_VIEW} SELECT * FROM view")
RECENT_PERFORMANCE_SQL = q(f""", {_VIEW} SELECT * FROM view
ORDER BY SalesYear DESC, SalesMonth DESC, TotalSales DESC, Category ASC NULLS FIRST, SubCategory ASC NULLS FIRST LIMIT 20""")
CATEGORY_FOR_YEAR_SQL = q(f""", {_VIEW} SELECT Category, CAST(sum(TotalSales) AS {MONEY}) AS TotalSales,
  CAST(sum(TotalProfit) AS {MONEY}) AS TotalProfit FROM view WHERE SalesYear = 2016 GROUP BY Category ORDER BY TotalSales DESC""")
YEAR_SUMMARY_SQL = q(f"""SELECT 2016 AS ReportYear, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit,
  CAST(sum(Quantity) AS BIGINT) AS Total_Quantity, CAST(count(DISTINCT OrderID) AS BIGINT) AS Order_Count,
  {pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct FROM lines WHERE YearNumber = 2016""")
TOP_N_PRODUCTS_SQL = _top(_PG, "Total_Profit", "Profit", where="WHERE Category = 'Devices'",
                          extra=f"CAST(sum(Sales) AS {MONEY}) AS Total_Sales, ")
CUSTOMER_SUMMARY_SQL = q(f"""SELECT CustomerName, Segment, CAST(count(DISTINCT OrderID) AS BIGINT) AS Total_Orders,
  CAST(sum(Quantity) AS BIGINT) AS Total_Quantity, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit
FROM lines WHERE CustomerID = 'KA-00001' GROUP BY CustomerName, Segment""")
CATEGORY_YEAR_SALES_SQL = q(f"""SELECT Category, YearNumber, CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit
FROM lines GROUP BY Category, YearNumber ORDER BY YearNumber, Category NULLS FIRST""")

KPI_DASHBOARD_SQL = q(f"""SELECT CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit,
  {pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct, CAST(sum(Quantity) AS BIGINT) AS Total_Quantity,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Total_Orders, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
  CAST(count(DISTINCT ProductID) AS BIGINT) AS Products, {round_div('sum(Discount)', 'count(*)', 6, 'DECIMAL(9,6)')} AS Avg_Discount
FROM lines""")
SALES_SHARE_SQL = q(f""", t AS (SELECT sum(Sales) AS T FROM lines),
m AS (SELECT 'Segment' AS Dimension, Segment AS Member, sum(Sales) AS S FROM lines GROUP BY Segment
      UNION ALL SELECT 'State', State, sum(Sales) FROM lines GROUP BY State)
SELECT Dimension, Member, CAST(S AS {MONEY}) AS Total_Sales, {pct('S', 'T')} AS Share_Pct FROM m, t""")
CUSTOMER_CONCENTRATION_SQL = q(f""", g AS (SELECT CustomerName, Segment, sum(Sales) AS S FROM lines GROUP BY CustomerName, Segment
  ORDER BY S DESC, CustomerName NULLS FIRST, Segment NULLS FIRST LIMIT 10),
t AS (SELECT sum(Sales) AS T FROM lines), tp AS (SELECT coalesce(sum(S), 0) AS TS FROM g)
SELECT 10 AS Top_N, CAST(TS AS {MONEY}) AS Top_Sales, CAST(T AS {MONEY}) AS Total_Sales, {pct('TS', 'T')} AS Share_Pct FROM tp, t""")
PERIOD_GROWTH_SQL = q(f""", {_YEARLY}, y AS (SELECT YearNumber, Total_Sales, lag(Total_Sales) OVER (ORDER BY YearNumber) AS Prior FROM yearly),
g AS (SELECT YearNumber, {pct('Total_Sales - Prior', 'Prior')} AS G FROM y),
best AS (SELECT YearNumber AS Best_Year, G AS Best_Growth_Pct FROM g WHERE G IS NOT NULL ORDER BY G DESC, YearNumber LIMIT 1),
ends AS (SELECT min(YearNumber) AS First_Year, max(YearNumber) AS Last_Year,
  arg_min(Total_Sales, YearNumber) AS First_Year_Sales, arg_max(Total_Sales, YearNumber) AS Last_Year_Sales FROM yearly)
SELECT First_Year, Last_Year, First_Year_Sales, Last_Year_Sales, {pct('Last_Year_Sales - First_Year_Sales', 'First_Year_Sales')} AS Growth_Pct,
  Best_Year, Best_Growth_Pct FROM ends LEFT JOIN best ON true""")
SEASONALITY_SQL = q(""", m AS (SELECT YearNumber, MonthNumber, sum(Sales) AS S, sum(Profit) AS P FROM lines GROUP BY YearNumber, MonthNumber),
r AS (SELECT *, row_number() OVER (PARTITION BY YearNumber ORDER BY S DESC, MonthNumber) AS hi,
             row_number() OVER (PARTITION BY YearNumber ORDER BY S ASC, MonthNumber) AS lo FROM m)
SELECT YearNumber, CAST(max(MonthNumber) FILTER (WHERE hi = 1) AS TINYINT) AS Peak_Month,
  CAST(max(MonthNumber) FILTER (WHERE lo = 1) AS TINYINT) AS Trough_Month,
  CAST(count(*) FILTER (WHERE P < 0) AS INTEGER) AS Loss_Months FROM r GROUP BY YearNumber ORDER BY YearNumber""")


def _exposure(level: str, group: str) -> str:
    return (f"SELECT '{level}' AS Level, CAST(count(*) AS BIGINT) AS Members, CAST(count(*) FILTER (WHERE P < 0) AS BIGINT) AS Loss_Making, "
            f"CAST(coalesce(sum(P) FILTER (WHERE P < 0), 0) AS {MONEY}) AS Total_Loss "
            f"FROM (SELECT {group}, sum(Profit) AS P FROM lines GROUP BY {group})")


LOSS_EXPOSURE_SQL = q(" UNION ALL ".join([_exposure("Product", "ProductKey"), _exposure("SubCategory", "Category, SubCategory"),
                                         _exposure("State", "State")]))

CONTROL_TOTALS_SQL = q(f"""SELECT CAST(sum(Sales) AS {MONEY}) AS Total_Sales, CAST(sum(Profit) AS {MONEY}) AS Total_Profit,
  CAST(sum(Quantity) AS BIGINT) AS Total_Quantity, {round_div('sum(Discount)', 'count(*)', 6, 'DECIMAL(9,6)')} AS Avg_Discount,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Distinct_Orders FROM lines""")
ROW_RECONCILIATION_SQL = q("""SELECT (SELECT count(*) FROM clean) AS Expected, (SELECT count(*) FROM lines) AS Loaded,
  CASE WHEN (SELECT count(*) FROM clean) = (SELECT count(*) FROM lines) THEN 'PASS' ELSE 'WARNING' END AS Status""")
_M = "DECIMAL(24,6)"
PROFILE_BASELINE_SQL = q(f"""SELECT * FROM (VALUES
  ('Row Count (FactSales)', (SELECT CAST(count(*) AS {_M}) FROM clean)),
  ('Total Sales', (SELECT CAST(sum(Sales) AS {_M}) FROM clean)),
  ('Total Profit', (SELECT CAST(sum(Profit) AS {_M}) FROM clean)),
  ('Total Quantity', (SELECT CAST(sum(Quantity) AS {_M}) FROM clean)),
  ('Average Discount', (SELECT {round_div('sum(Discount)', 'count(*)', 6, _M)} FROM clean)),
  ('Distinct Orders', (SELECT CAST(count(DISTINCT OrderID) AS {_M}) FROM clean)),
  ('Distinct Customers', (SELECT CAST(count(DISTINCT CustomerID) AS {_M}) FROM clean)),
  ('Distinct Products (natural ProductID count)', (SELECT CAST(count(DISTINCT ProductID) AS {_M}) FROM clean))
) v(Metric, Value)""")
METRIC_RECONCILIATION_SQL = PROFILE_BASELINE_SQL.replace("SELECT * FROM (VALUES", f""", src AS (SELECT * FROM (VALUES""").replace(
    ") v(Metric, Value)", f""") v(Metric, Value)),
wh AS (SELECT * FROM (VALUES
  ('Row Count (FactSales)', (SELECT CAST(count(*) AS {_M}) FROM lines)),
  ('Total Sales', (SELECT CAST(sum(Sales) AS {_M}) FROM lines)),
  ('Total Profit', (SELECT CAST(sum(Profit) AS {_M}) FROM lines)),
  ('Total Quantity', (SELECT CAST(sum(Quantity) AS {_M}) FROM lines)),
  ('Average Discount', (SELECT {round_div('sum(Discount)', 'count(*)', 6, _M)} FROM lines)),
  ('Distinct Orders', (SELECT CAST(count(DISTINCT OrderID) AS {_M}) FROM lines)),
  ('Distinct Customers', (SELECT CAST(count(*) AS {_M}) FROM dim_customer)),
  ('Distinct Products (natural ProductID count)', (SELECT CAST(count(*) AS {_M}) FROM dim_product))
) v(Metric, Value))
SELECT src.Metric, src.Value AS SourceValue, wh.Value AS WarehouseValue,
  CASE WHEN src.Metric = 'Distinct Products (natural ProductID count)' THEN CASE WHEN wh.Value >= src.Value THEN 'PASS (see note)' ELSE 'FAIL' END
       WHEN wh.Value = src.Value THEN 'PASS' WHEN abs(wh.Value - src.Value) < 0.01 THEN 'PASS (rounding)' ELSE 'FAIL' END AS Status
FROM src JOIN wh USING (Metric)""", 1)
ORPHAN_KEYS_SQL = q(""", fact AS (SELECT * FROM lines)
SELECT 'Orphan CustomerKey' AS Check_, CAST(count(*) FILTER (WHERE CustomerKey NOT IN (SELECT CustomerKey FROM dim_customer)) AS BIGINT) AS Violations FROM fact
UNION ALL SELECT 'Orphan ProductKey', CAST(count(*) FILTER (WHERE ProductKey NOT IN (SELECT ProductKey FROM dim_product)) AS BIGINT) FROM fact
UNION ALL SELECT 'Orphan LocationKey', CAST(count(*) FILTER (WHERE LocationKey NOT IN (SELECT LocationKey FROM dim_location)) AS BIGINT) FROM fact
UNION ALL SELECT 'Orphan ShipModeKey', CAST(count(*) FILTER (WHERE ShipModeKey NOT IN (SELECT ShipModeKey FROM dim_ship_mode)) AS BIGINT) FROM fact
UNION ALL SELECT 'Orphan OrderDateKey', CAST(count(*) FILTER (WHERE OrderDateKey NOT IN (SELECT DateKey FROM calendar)) AS BIGINT) FROM fact
UNION ALL SELECT 'Orphan ShipDateKey', CAST(count(*) FILTER (WHERE ShipDateKey NOT IN (SELECT DateKey FROM calendar)) AS BIGINT) FROM fact""")
BUSINESS_RULES_SQL = q("""SELECT 'Negative or zero Sales' AS Check_, CAST(count(*) FILTER (WHERE Sales <= 0) AS BIGINT) AS Violations FROM lines
UNION ALL SELECT 'Non-positive Quantity', CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) FROM lines
UNION ALL SELECT 'Discount out of [0,1] range', CAST(count(*) FILTER (WHERE Discount < 0 OR Discount > 1) AS BIGINT) FROM lines
UNION ALL SELECT 'Ship Date before Order Date', CAST(count(*) FILTER (WHERE ShipDate < OrderDate) AS BIGINT) FROM lines""")

PROFILE_DATES_SQL = q(f"""SELECT min(OrderDate) AS MinOrderDate, max(OrderDate) AS MaxOrderDate, min(ShipDate) AS MinShipDate, max(ShipDate) AS MaxShipDate,
  CAST(greatest(max(OrderDate), max(ShipDate)) - least(min(OrderDate), min(ShipDate)) + 1 AS INTEGER) AS SpanDays,
  CAST(count(*) FILTER (WHERE ShipDate < OrderDate) AS BIGINT) AS ShipBeforeOrder,
  {round_div('sum(ShipDate - OrderDate)', 'count(*)', 2, 'DECIMAL(18,2)')} AS AvgShipDays,
  CAST(min(ShipDate - OrderDate) AS INTEGER) AS MinShipDays, CAST(max(ShipDate - OrderDate) AS INTEGER) AS MaxShipDays FROM clean""")
PROFILE_KEYS_SQL = q(f""", n AS (SELECT count(*) AS rows FROM staging),
k AS (SELECT 'RowID' AS Key, (SELECT count(*) FROM (SELECT DISTINCT RowID FROM staging)) AS d
      UNION ALL SELECT 'OrderID', (SELECT count(*) FROM (SELECT DISTINCT OrderID FROM staging))
      UNION ALL SELECT 'OrderID, ProductID', (SELECT count(*) FROM (SELECT DISTINCT OrderID, ProductID FROM staging)))
SELECT Key, CAST(d AS BIGINT) AS Distinct, CAST(rows - d AS BIGINT) AS Duplicates, {round_div('rows', 'd', 2, 'DECIMAL(18,2)')} AS RowsPerKey FROM k, n""")
PROFILE_DEPENDENCIES_SQL = q("""SELECT 'CustomerID -> CustomerName' AS Dependency, CustomerID AS Key, CAST(count(DISTINCT CustomerName) AS BIGINT) AS Variants
FROM staging WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(DISTINCT CustomerName) > 1
UNION ALL SELECT 'ProductID -> ProductName', ProductID, CAST(count(DISTINCT ProductName) AS BIGINT)
FROM staging WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING count(DISTINCT ProductName) > 1""")
_FREQ = ["ShipMode", "Segment", "Country", "Region", "State", "Category", "SubCategory"]
PROFILE_FREQUENCIES_SQL = q(", n AS (SELECT count(*) AS T FROM staging), c AS ("
                            + " UNION ALL ".join(f"SELECT '{c}' AS \"Column\", {c} AS Value, count(*) AS Rows FROM staging GROUP BY {c}" for c in _FREQ)
                            + f") SELECT \"Column\", Value, CAST(Rows AS BIGINT) AS Rows, {pct('Rows', 'T')} AS SharePct FROM c, n")
_OL_COLS = ["RowID", "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName", "Segment", "Country", "City",
            "State", "PostalCode", "Region", "ProductID", "Category", "SubCategory", "ProductName", "Sales", "Quantity",
            "Discount", "Profit", "source_file", "extracted_at"]
PROFILE_STRUCTURE_SQL = ("SELECT CAST(count(*) AS BIGINT) AS Rows, 23 AS Columns, "
                         "CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS DuplicateRows, "
                         "CAST(count(*) - count(DISTINCT RowID) AS BIGINT) AS DuplicateIds, CAST("
                         + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _OL_COLS)
                         + " AS BIGINT) AS MissingCells FROM order_lines")
PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"Column\", '{'timestamp_ntz' if c == 'extracted_at' else 'string'}' AS Type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS Nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS Distinct FROM order_lines"
    for c in _OL_COLS)
PROFILE_NUMERIC_SQL = q(" UNION ALL ".join(
    f"SELECT '{m}' AS Field, CAST(min({m}) AS DOUBLE) AS Min, quantile_cont(CAST({m} AS DOUBLE), 0.25) AS P25, "
    f"quantile_cont(CAST({m} AS DOUBLE), 0.5) AS Median, quantile_cont(CAST({m} AS DOUBLE), 0.75) AS P75, CAST(max({m}) AS DOUBLE) AS Max, "
    f"CAST(avg({m}) AS DOUBLE) AS Mean, stddev_samp(CAST({m} AS DOUBLE)) AS StdDev FROM clean"
    for m in ["Sales", "Quantity", "Discount", "Profit"]))

CONSTRAINT_OFFENDERS_SQL = q(" UNION ALL ".join(
    f"SELECT '{t}' AS TableName, '{','.join(k)}' AS NaturalKey, "
    f"concat_ws(' | ', {', '.join(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}{chr(39)})' for c in k)}) AS KeyValue, "
    f"CAST(count(*) AS BIGINT) AS Rows FROM {src} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, src, k in [
        ("DimCustomer", "dim_customer", ["CustomerID"]),
        ("DimProduct", "dim_product", ["ProductID", "ProductName", "Category", "SubCategory"]),
        ("DimLocation", "dim_location", ["City", "State", "PostalCode", "Region"]),
        ("DimShipMode", "dim_ship_mode", ["ShipMode"]),
        ("DimDate", "calendar", ["FullDate"]),
        ("FactSales", "(SELECT RowID AS SourceRowID FROM lines)", ["SourceRowID"]),
    ]))

# A data line is readable when its quotes pair up and it has 20 commas outside quoted segments.
_UNQUOTED = """regexp_replace(line, '"[^"]*"', '', 'g')"""
_READABLE = (f"""((length(line) - length(replace(line, '"', ''))) % 2 = 0 """
             f"AND length({_UNQUOTED}) - length(replace({_UNQUOTED}, ',', '')) = 20)")
CSV_LOAD_REPORT_SQL = f"""SELECT file_name, CAST(count(*) FILTER (WHERE {_READABLE}) AS BIGINT) AS Staged,
  CAST(count(*) FILTER (WHERE NOT {_READABLE}) AS BIGINT) AS Unreadable
FROM csv_exports WHERE line_no > 1 AND line <> '' GROUP BY file_name ORDER BY file_name"""

_HEADERS = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment",
            "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category",
            "Product Name", "Sales", "Quantity", "Discount", "Profit"]
_REQUIRED = "[" + ", ".join(f"'{h}'" for h in _HEADERS) + "]"
_STATUS = f"""status AS (
  SELECT f.file_name,
    CASE WHEN h.file_name IS NULL THEN 'NO SHEET'
         WHEN len(list_filter({_REQUIRED}, lambda x: NOT list_contains(coalesce(t.texts, []), x))) > 0 THEN 'MISSING'
         ELSE 'OK' END AS Status,
    CASE WHEN h.file_name IS NULL THEN CAST([] AS VARCHAR[])
         ELSE list_filter({_REQUIRED}, lambda x: NOT list_contains(coalesce(t.texts, []), x)) END AS Missing,
    CASE WHEN h.file_name IS NULL THEN CAST([] AS VARCHAR[])
         ELSE list_filter(coalesce(t.texts, []), lambda x: NOT list_contains({_REQUIRED}, x)) END AS Extra
  FROM (SELECT DISTINCT file_name FROM sheet_cells) f
  LEFT JOIN (SELECT DISTINCT file_name FROM sheet_cells WHERE sheet_name = 'Region_Orders') h USING (file_name)
  LEFT JOIN (SELECT file_name, list(text ORDER BY col_no) AS texts FROM sheet_cells
             WHERE sheet_name = 'Region_Orders' AND row_no = 1 AND kind = 'text' AND text IS NOT NULL
             GROUP BY file_name) t USING (file_name))"""
CONFORM_COLUMNS_SQL = f"WITH {_STATUS} SELECT * FROM status ORDER BY file_name"
_NUMBER_TEXT = ("regexp_replace(regexp_replace(CAST(CAST(number AS DECIMAL(38,4)) AS VARCHAR), "
                "'(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')")
_VALUE = (f"CASE kind WHEN 'text' THEN text "
          f"WHEN 'date' THEN strftime(DATE '1899-12-30' + CAST(floor(number) AS INTEGER), '%Y-%m-%d') "
          f"WHEN 'number' THEN {_NUMBER_TEXT} END")
_COLUMN_OF = dict(zip(_HEADERS, ["RowID", "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName",
                                 "Segment", "Country", "City", "State", "PostalCode", "Region", "ProductID", "Category",
                                 "SubCategory", "ProductName", "Sales", "Quantity", "Discount", "Profit"]))
WORKBOOK_INGEST_SQL = f"""WITH {_STATUS},
cells AS (SELECT c.* FROM sheet_cells c JOIN status s USING (file_name) WHERE s.Status = 'OK' AND c.sheet_name = 'Region_Orders'),
hdr AS (SELECT file_name, text AS header, min(col_no) AS col_no FROM cells
        WHERE row_no = 1 AND kind = 'text' AND list_contains({_REQUIRED}, text) GROUP BY file_name, text),
body AS (SELECT c.file_name, c.row_no, h.header, {_VALUE} AS value FROM cells c JOIN hdr h USING (file_name, col_no) WHERE c.row_no > 1)
SELECT file_name, CAST(row_no AS INTEGER) AS row_no, """ + ", ".join(
    f"max(CASE WHEN header = '{h}' THEN value END) AS {c}" for h, c in _COLUMN_OF.items()) + """
FROM body GROUP BY file_name, row_no"""

# A CSV round trip gives back current staging, with empty text read back as null.
CSV_EXPORT_ROUNDTRIP_SQL = q("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _COLUMN_OF.values()) + " FROM staging")

_TEXTS = ["OrderID", "ShipMode", *CUSTOMER, *LOCATION, *PRODUCT]
_LENGTHS = {"OrderID": 20, "CustomerID": 20, "CustomerName": 100, "ProductName": 300, "PostalCode": 10, "Country": 60, "City": 60, "State": 60}
_VALID = " AND ".join(f"t_{c} IS NOT NULL" for c in ["RowID", "OrderDate", "ShipDate", "Sales", "Quantity", "Discount", "Profit"])
_VALUE_OF = {c: _trim(c) if c == "PostalCode" else c for c in _TEXTS}
QUARANTINE_LOAD_SQL = q(f"""
SELECT RowID, Reasons, CASE WHEN Reasons = '' THEN CustomerName END AS CustomerName,
       CASE WHEN Reasons = '' THEN Segment END AS Segment, CASE WHEN Reasons = '' THEN Country END AS Country
FROM (
  SELECT RowID, Reasons,
         first_value(CustomerName) OVER customer AS CustomerName, first_value(Segment) OVER customer AS Segment, first_value(Country) OVER place AS Country
  FROM (
    SELECT *, CASE WHEN NOT ({_VALID}) THEN 'TYPE' ELSE concat_ws(',',
        CASE WHEN {" OR ".join(f"{c} IS NULL" for c in _TEXTS)} THEN 'NULL' END,
        CASE WHEN {" OR ".join(f"coalesce(length({v}), 0) > {_LENGTHS.get(c, 30)}" for c, v in _VALUE_OF.items())} THEN 'LENGTH' END,
        CASE WHEN t_Quantity < 1 OR t_Discount < 0 OR t_Discount > 1 OR t_Sales < 0 THEN 'CHECK' END,
        CASE WHEN count(*) FILTER ({_VALID}) OVER (PARTITION BY t_RowID) > 1 THEN 'DUPLICATE' END) END AS Reasons
    FROM typed)
  WINDOW customer AS (PARTITION BY Reasons = '', CustomerID ORDER BY extracted_at DESC, CustomerName DESC, Segment DESC),
         place AS (PARTITION BY Reasons = '', City, State, {_trim('PostalCode')}, Region ORDER BY extracted_at DESC, Country DESC))""")

BOUGHT_TOGETHER_SQL = q(f"""
SELECT A, B, n, NA, NB, {round_div("n * total", "NA * NB", 4, "DECIMAL(24,4)")} AS Lift
FROM (
  SELECT a.ProductID AS A, b.ProductID AS B, count(DISTINCT a.OrderID) AS n,
         (SELECT count(DISTINCT OrderID) FROM lines l WHERE l.ProductID = a.ProductID) AS NA,
         (SELECT count(DISTINCT OrderID) FROM lines l WHERE l.ProductID = b.ProductID) AS NB,
         (SELECT count(DISTINCT OrderID) FROM lines l WHERE l.ProductID IS NOT NULL) AS total
  FROM lines a JOIN lines b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
  GROUP BY a.ProductID, b.ProductID)""")

DISCOUNT_EFFECT_SQL = q("""
SELECT Category, SubCategory, count(DISTINCT ProductKey), count(*), round(sum((d - md) * (m - mm)) / sum((d - md) * (d - md)), 6)
FROM (
  SELECT *, avg(d) OVER w AS md, avg(m) OVER w AS mm, min(Discount) OVER w < max(Discount) OVER w AS varies
  FROM (SELECT *, CAST(Discount AS DOUBLE) AS d, CAST(Profit AS DOUBLE) / CAST(Sales AS DOUBLE) AS m FROM lines WHERE Sales > 0)
  WINDOW w AS (PARTITION BY ProductKey))
WHERE varies GROUP BY Category, SubCategory""")

CUSTOMER_RETENTION_SQL = q(f"""
, bought AS (SELECT CustomerID, year(OrderDate) * 4 + quarter(OrderDate) - 1 AS t, Sales FROM lines WHERE CustomerID IS NOT NULL),
firsts AS (SELECT CustomerID, min(t) AS cohort FROM bought GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS everyone FROM firsts GROUP BY cohort)
SELECT CAST(cohort // 4 AS SMALLINT), CAST(cohort % 4 + 1 AS TINYINT), t - cohort, n, {pct("n", "everyone")}, S
FROM (SELECT cohort, t, count(DISTINCT CustomerID) AS n, sum(Sales) AS S FROM bought JOIN firsts USING (CustomerID) GROUP BY cohort, t)
JOIN sizes USING (cohort)""")

GROWTH_DRIVERS_SQL = q(f"""
, years AS (SELECT YearNumber AS y, lag(YearNumber) OVER (ORDER BY YearNumber) AS prior FROM (SELECT DISTINCT YearNumber FROM lines)),
members AS (
  SELECT y, prior, ProductKey, Category, SubCategory,
         coalesce(sum(Quantity) FILTER (YearNumber = y), 0) AS q1, coalesce(sum(Quantity) FILTER (YearNumber = prior), 0) AS q0,
         coalesce(sum(Sales) FILTER (YearNumber = y), 0) AS s1, coalesce(sum(Sales) FILTER (YearNumber = prior), 0) AS s0
  FROM lines JOIN years ON YearNumber IN (y, prior) WHERE prior IS NOT NULL GROUP BY ALL),
effects AS (SELECT *, CASE WHEN q1 > 0 AND q0 > 0 THEN {round_div("(q1 - q0) * s0", "q0", 4, "DECIMAL(28,4)")} END AS volume FROM members)
SELECT y, Category, SubCategory, prior, sum(s1 - s0), coalesce(sum(volume), 0), coalesce(sum(s1 - s0 - volume), 0),
       coalesce(sum(s1 - s0) FILTER (volume IS NULL), 0)
FROM effects GROUP BY y, prior, Category, SubCategory""")

PRICE_OUTLIERS_SQL = q(f"""
, priced AS (
  SELECT *, {round_div("Sales", "Quantity * (1 - Discount)", 4, "DECIMAL(22,4)")} AS price
  FROM lines WHERE Quantity > 0 AND Sales > 0 AND Discount >= 0 AND Discount < 1),
placed AS (SELECT ProductKey, price, row_number() OVER (PARTITION BY ProductKey ORDER BY price) AS place, count(*) OVER (PARTITION BY ProductKey) AS n FROM priced),
usual AS (SELECT ProductKey, {round_div("min(price) + max(price)", "2", 4, "DECIMAL(22,4)")} AS median
          FROM placed WHERE place IN ((n + 1) // 2, (n + 2) // 2) GROUP BY ProductKey)
SELECT RowID, OrderID, ProductID, ProductName, Quantity, Sales, Discount, price, median
FROM priced JOIN usual USING (ProductKey) WHERE price > median * 2 OR price * 2 < median""")

SALES_CUBE_SQL = q("""
SELECT concat_ws(',', CASE WHEN grouping(YearNumber) = 0 THEN 'YearNumber' END, CASE WHEN grouping(Category) = 0 THEN 'Category' END,
                 CASE WHEN grouping(Segment) = 0 THEN 'Segment' END, CASE WHEN grouping(State) = 0 THEN 'State' END,
                 CASE WHEN grouping(ShipMode) = 0 THEN 'ShipMode' END),
       YearNumber, Category, Segment, State, ShipMode, count(DISTINCT OrderID), count(DISTINCT CustomerID), sum(Quantity), sum(Sales), sum(Profit)
FROM lines GROUP BY CUBE (YearNumber, Category, Segment, State, ShipMode)""")

SILENT_CUSTOMERS_SQL = q("""
, days AS (SELECT DISTINCT CustomerID, OrderDate FROM lines WHERE CustomerID IS NOT NULL),
gaps AS (SELECT *, OrderDate - lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate) AS gap FROM days),
waits AS (SELECT CustomerID, max(OrderDate) AS latest, max(gap) AS longest, count(*) AS n FROM gaps GROUP BY CustomerID)
SELECT CustomerID, latest, (SELECT max(OrderDate) FROM lines) - latest AS silent, longest, n, sum(Sales), sum(Profit)
FROM waits JOIN lines USING (CustomerID) GROUP BY ALL HAVING silent > longest""")

QUERIES: dict[str, str] = {
    name[:-4].lower(): value for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
