"""DuckDB expected-result SQL of the monthly time series and trend reports."""

from fleetlens.plans.common_sql import FLEET_MONTHLY, LONG, SERIES, TRUCKS_D, half_up, safe_ratio, with_ctes
from fleetlens.sources.sources_sql import READ_FUEL_LOG_SQL

UNPIVOT_MONTHS_SQL = with_ctes([TRUCKS_D, LONG], "SELECT * FROM long")

MONTHLY_SERIES_SQL = with_ctes([TRUCKS_D, LONG, SERIES], "SELECT * FROM series")

TIME_SERIES_PREP_SQL = with_ctes(
    [TRUCKS_D, LONG, SERIES],
    "SELECT driverid, truckid, model, year_month, miles, gas, mpg, year, month, date, quarter FROM series",
)

MONTHLY_REPORT_SQL = with_ctes(
    [TRUCKS_D, LONG, SERIES],
    f"""SELECT year_month, count(DISTINCT driverid) AS active_drivers,
       CAST(sum(miles) AS BIGINT) AS total_miles, CAST(sum(gas) AS BIGINT) AS total_gas,
       {half_up(safe_ratio("sum(miles)", "sum(gas)"))} AS fleet_mpg,
       {half_up("avg(mpg)")} AS avg_driver_mpg,
       {half_up("min(mpg)")} AS min_mpg,
       {half_up("max(mpg)")} AS max_mpg
FROM series GROUP BY year_month ORDER BY year_month""",
)

YEARLY_REPORT_SQL = with_ctes(
    [TRUCKS_D, LONG, SERIES],
    f"""SELECT year, count(DISTINCT driverid) AS drivers, {half_up("avg(mpg)")} AS avg_mpg,
       CAST(sum(miles) AS BIGINT) AS total_miles, CAST(sum(gas) AS BIGINT) AS total_gas
FROM series GROUP BY year ORDER BY year""",
)

BEST_WORST_MONTHS_SQL = with_ctes(
    [
        TRUCKS_D,
        LONG,
        SERIES,
        f"pm AS (SELECT year_month, {half_up('avg(mpg)')} AS avg_mpg FROM series GROUP BY year_month)",
        """b AS (SELECT 'Best Months' AS category, year_month, avg_mpg FROM pm
  ORDER BY avg_mpg DESC NULLS LAST, year_month ASC LIMIT 5)""",
        """w AS (SELECT 'Worst Months' AS category, year_month, avg_mpg FROM pm
  ORDER BY avg_mpg ASC NULLS LAST, year_month ASC LIMIT 5)""",
    ],
    "SELECT * FROM b UNION ALL SELECT * FROM w",
)

FLEET_MONTHLY_SQL = with_ctes([TRUCKS_D, LONG, SERIES, FLEET_MONTHLY], "SELECT * FROM fleet_monthly ORDER BY date")

YEARLY_TRENDS_SQL = with_ctes(
    [TRUCKS_D, LONG, SERIES, FLEET_MONTHLY],
    """SELECT year, avg(fleet_mpg) AS avg_yearly_mpg,
       CAST(sum(total_miles) AS BIGINT) AS total_yearly_miles, CAST(sum(total_gas) AS BIGINT) AS total_yearly_gas
FROM fleet_monthly GROUP BY year ORDER BY year""",
)

SEASONAL_PATTERNS_SQL = with_ctes(
    [TRUCKS_D, LONG, SERIES, FLEET_MONTHLY],
    """SELECT quarter, avg(fleet_mpg) AS avg_quarterly_mpg, CAST(avg(total_miles) AS DOUBLE) AS avg_quarterly_miles
FROM fleet_monthly GROUP BY quarter ORDER BY quarter""",
)

LAG_FEATURES_SQL = with_ctes(
    [
        TRUCKS_D,
        LONG,
        SERIES,
        FLEET_MONTHLY,
        """lf AS (SELECT *,
         lag(fleet_mpg, 1) OVER w AS mpg_lag1,
         lag(fleet_mpg, 2) OVER w AS mpg_lag2,
         lag(fleet_mpg, 3) OVER w AS mpg_lag3,
         lag(total_miles, 1) OVER w AS miles_lag1,
         lag(total_gas, 1) OVER w AS gas_lag1,
         CAST(month AS DOUBLE) AS month_num,
         CAST(quarter AS DOUBLE) AS quarter_num
  FROM fleet_monthly WINDOW w AS (ORDER BY date))""",
    ],
    """SELECT * FROM lf WHERE COLUMNS(*) IS NOT NULL ORDER BY date""",
)

TIME_SPLIT_SQL = with_ctes(
    [
        TRUCKS_D,
        LONG,
        SERIES,
        FLEET_MONTHLY,
        """lf AS (SELECT *,
         lag(fleet_mpg, 1) OVER w AS mpg_lag1,
         lag(fleet_mpg, 2) OVER w AS mpg_lag2,
         lag(fleet_mpg, 3) OVER w AS mpg_lag3,
         lag(total_miles, 1) OVER w AS miles_lag1,
         lag(total_gas, 1) OVER w AS gas_lag1
  FROM fleet_monthly WINDOW w AS (ORDER BY date))""",
        "feat AS (SELECT * FROM lf WHERE COLUMNS(*) IS NOT NULL)",
    ],
    """SELECT year_month, CASE WHEN year < 2013 THEN 'train' ELSE 'test' END AS split
FROM feat WHERE year <= 2013""",
)

FUEL_HISTORY_UPDATE_SQL = with_ctes(
    [
        TRUCKS_D,
        LONG,
        SERIES,
        f"typed AS ({READ_FUEL_LOG_SQL})",
        """parts AS (
  SELECT driverid, date, miles, gas FROM series
  UNION ALL
  SELECT driverid, CAST(date_trunc('month', date) AS DATE), miles, gas
  FROM typed WHERE driverid IS NOT NULL AND date IS NOT NULL AND miles > 0 AND gas > 0)""",
        """totals AS (
  SELECT driverid, date, CAST(sum(miles) AS BIGINT) AS miles, CAST(sum(gas) AS BIGINT) AS gas
  FROM parts GROUP BY driverid, date)""",
    ],
    """SELECT s.driverid, t.truckid, t.model, strftime(s.date, '%Y-%m') AS year_month, s.miles, s.gas,
       s.miles::DOUBLE / s.gas AS mpg, s.date, CAST(year(s.date) AS INTEGER) AS year,
       CAST(month(s.date) AS INTEGER) AS month, CAST(quarter(s.date) AS INTEGER) AS quarter
FROM totals s LEFT JOIN trucks_d t ON t.driverid = s.driverid""",
)
