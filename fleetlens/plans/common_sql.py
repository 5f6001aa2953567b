"""Shared pieces of the DuckDB expected-result SQL that states what the fleet jobs return.

The expected-result SQL reads the fleet tables registered as views under their own names. Rounding and
division rules are spelled out so that DuckDB computes what the Spark jobs compute:

* half-up rounding of a double reads it as a 12-place decimal first (Spark reads the double's
  shortest decimal text; the two agree away from exact ties at the twelfth place);
* half-even rounding and truncation act on the double;
* divisions guard zero denominators explicitly.
"""

from __future__ import annotations

from fleetlens.functions.months import month_column_prefix
from fleetlens.sources.schemas import declared_months


def half_up(expr: str, digits: int = 2) -> str:
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


def half_even(expr: str, digits: int = 4) -> str:
    scale = float(10**digits)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def int_part(expr: str) -> str:
    return f"CAST(trunc({expr}) AS INTEGER)"


def safe_ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END)"


def ieee_ratio(num: str, den: str) -> str:
    return (
        f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL "
        f"WHEN ({den}) = 0 THEN (CASE WHEN ({num}) > 0 THEN 'Infinity'::DOUBLE "
        f"WHEN ({num}) < 0 THEN '-Infinity'::DOUBLE ELSE NULL END) "
        f"ELSE CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END)"
    )


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


TRUCKS_D = "trucks_d AS (SELECT DISTINCT * FROM trucks)"
DRIVER_RISK_D = "driver_risk_d AS (SELECT DISTINCT * FROM driver_risk)"

DRIVER_MPG = f"""driver_mpg AS (
  SELECT driverid, truckid, model,
         CAST(sum(Miles) AS BIGINT) AS total_miles,
         CAST(sum(Gas) AS BIGINT) AS total_gas,
         {safe_ratio("sum(Miles)", "sum(Gas)")} AS avg_mpg
  FROM fuel_log GROUP BY driverid, truckid, model)"""


def _long_sql() -> str:
    branches = []
    for year, month in declared_months():
        prefix = month_column_prefix(year, month)
        branches.append(
            f"SELECT driverid, truckid, model, '{year:04d}-{month:02d}' AS year_month, "
            f"{prefix}_miles AS miles, {prefix}_gas AS gas FROM trucks_d"
        )
    return "long AS (\n  " + "\n  UNION ALL ".join(branches) + ")"


# Wide history to one row per driver and month (declared month layout).
LONG = _long_sql()

SERIES = """series AS (
  SELECT driverid, truckid, model, year_month, miles, gas,
         CAST(miles AS DOUBLE) / CAST(gas AS DOUBLE) AS mpg,
         make_date(CAST(substr(year_month, 1, 4) AS INTEGER), CAST(substr(year_month, 6, 2) AS INTEGER), 1) AS date,
         CAST(substr(year_month, 1, 4) AS INTEGER) AS year,
         CAST(substr(year_month, 6, 2) AS INTEGER) AS month,
         CAST((CAST(substr(year_month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS quarter
  FROM long WHERE miles > 0 AND gas > 0)"""

HISTORY = """history AS (
  SELECT driverid, truckid, model, year_month, miles, gas,
         CASE WHEN gas > 0 AND miles IS NOT NULL THEN CAST(miles AS DOUBLE) / CAST(gas AS DOUBLE) END AS mpg
  FROM long)"""

FLEET_MONTHLY = f"""fleet_monthly AS (
  SELECT year_month, date, year, month, quarter,
         CAST(sum(miles) AS BIGINT) AS total_miles,
         CAST(sum(gas) AS BIGINT) AS total_gas,
         avg(mpg) AS avg_mpg,
         count(*) AS active_drivers,
         stddev_samp(mpg) AS mpg_stddev,
         {safe_ratio("sum(miles)", "sum(gas)")} AS fleet_mpg
  FROM series GROUP BY year_month, date, year, month, quarter)"""
