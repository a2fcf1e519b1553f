"""Product-review analytics on PySpark that correct for reviewer rating bias.

A *review* is a row of ``product_id, user_id, rating, ts``. Its *score*, or normalized rating, is its rating minus the
user's mean rating. A product's *mnr* (maximum normalized rating) is the highest score it received.
"""

__version__ = "0.1.0"
