"""airlens: panel analytics for air-quality readings and country indicators on Spark.

Raw station readings are cleaned and reduced to a (country, year, pollutant)
panel, joined to city and indicator tables, and analysed with threshold
reports, profiles, trends, correlation and independence tests, principal
components, similarity graphs and regression models.  Every operator takes
and returns Spark DataFrames; heavy work stays on the executors and only
model-sized values (p x p matrices, coefficients) reach the Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
