"""tickforge: Spark-native analytics for wide, time-ordered market data.

Profiles and validates bar tables, derives order-book, order-flow, lag and
rolling features, selects features by correlation and importance, splits data
by time without leakage, fits linear and boosted-tree regressors, blends and
corrects their predictions, and reports errors by volatility regime.  Every
operator takes and returns Spark DataFrames; only small results such as
thresholds, bounds and coefficient matrices ever reach the driver.
"""

__all__ = ["session"]
