"""shopgrid: retail analytics on Spark.

Raw shop extracts become a star schema (six dimensions and an order-line sales
fact); reports, time-series analyses, customer and product models and market
basket rules are DataFrame jobs over that star.
"""

__all__ = ["session"]
