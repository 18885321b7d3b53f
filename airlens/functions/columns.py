"""Small column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six pollutants of the study, in their reporting order.
POLLUTANT_CODES = ("pm25", "pm10", "no2", "o3", "so2", "co")

# Unit stamped on the country panel.
PANEL_UNIT = "µg/m³"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, digits: int) -> Column:
    """Decimal rounding with ties away from zero, as SQL ROUND does on numerics.

    The double is first brought to 9 decimals, so that binary noise does not move a
    decimal tie (20.7 / 6 = 3.4499999999999997 rounds to 3.5, as 3.45 does).
    """
    return F.round(col(c).try_cast("decimal(38,9)"), digits).cast("double")


def is_number(c) -> Column:
    """Non-null and not NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num), F.when(col(den) != 0, col(den)))


def upper_bands(value, edges: Sequence[float], labels: Sequence[str], lower_open_at=None) -> Column:
    """Bands (e_{i-1}, e_i] with the upper edge included; values above the last edge get the last label.

    labels has len(edges) + 1 entries.  Values at or below lower_open_at (when given) get NULL.
    """
    v = col(value)
    expr = F.when(v.isNull(), None)
    if lower_open_at is not None:
        expr = expr.when(v <= lower_open_at, None)
    for e, lab in zip(edges, labels):
        expr = expr.when(v <= e, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def below_bands(value, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bands with strict upper edges: v < e_0 → labels[0], …, else labels[-1]; NULL stays NULL."""
    v = col(value)
    expr = F.when(v.isNull(), None)
    for e, lab in zip(edges, labels):
        expr = expr.when(v < e, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def pollution_column(p: str) -> str:
    return f"pollution_{p}"


POLLUTION_COLUMNS = tuple(pollution_column(p) for p in POLLUTANT_CODES)


def decimal_rounding_sql(sql: str) -> str:
    """Rewrite every round(x, d) of a SQL text to round on a 9-decimal numeric, as round_half_away does."""
    out, i, low = [], 0, sql.lower()
    while True:
        j = low.find("round(", i)
        if j < 0 or (j > 0 and (low[j - 1].isalnum() or low[j - 1] == "_")):
            if j < 0:
                out.append(sql[i:])
                return "".join(out)
            out.append(sql[i:j + 6])
            i = j + 6
            continue
        depth, k, comma = 0, j + 6, None
        while True:
            ch = sql[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                comma = k
            k += 1
        inner = decimal_rounding_sql(sql[j + 6:comma])
        out.append(sql[i:j])
        out.append(f"CAST(round(CAST({inner} AS DECIMAL(38,9)), {sql[comma + 1:k].strip()}) AS DOUBLE)")
        i = k + 1


def safe_corr(x, y) -> Column:
    """Pearson r as an aggregate, NULL (instead of a division error) when either side is constant."""
    return F.try_divide(F.covar_pop(col(x), col(y)), F.sqrt(F.var_pop(col(x)) * F.var_pop(col(y))))
