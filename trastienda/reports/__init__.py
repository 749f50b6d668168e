"""Reports on sales, products, customers, inventory and the web shop.

Facts are aggregated by key before they are joined to a dimension. With one row per key, the join is
small, has no skew, and does not need to broadcast a growing dimension.
"""
